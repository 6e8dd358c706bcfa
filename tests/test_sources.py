"""Tests for reading text across file splits, atomic output publishing and versioned tables."""

import gzip
import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from itemsim import scratch
from itemsim.plans import seek
from itemsim.sources import dumps, folders, text
from itemsim.sources.versioned import VersionedTable
from tests.support import create_df, make_review, collect_sorted, write_text


@pytest.fixture
def tiny_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "97",
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.files.maxPartitionNum": "8",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        }
    )


def make_irregular_text(seed: int, line_endings: list[str]) -> str:
    """Generate variable-length blocks of numbered lines separated by a random number of empty lines."""
    rng = random.Random(seed)
    lines = [
        (
            rng.choice([f"line {n} é", f"line {n}", " ", "", ""])
            if n % 200 < 150
            else f"{n}"
        )
        for n in range(500)
    ]
    return "".join(line + rng.choice(line_endings) for line in lines) + "unfinished"


@pytest.mark.parametrize("endings", [["\n"], ["\r\n"], ["\r"], ["\n", "\r\n", "\r"]])
def test_dump_records_are_preserved_across_file_splits(
    spark, tmp_path, tiny_splits, endings
):
    contents = {
        "a": make_irregular_text(1, endings),
        "b": "\n\n" + make_irregular_text(2, endings),
        "c": "",
        "d": "\n",
        "e": "one",
    }
    for name, content in contents.items():
        write_text(tmp_path / name, content)
    actual = collect_sorted(
        dumps.read_records(spark, str(tmp_path)).select(
            "dump_name", "record_id", "record_text"
        )
    )
    assert [(Path(file).name, *record) for file, *record in actual] == [
        (name, match.string.count("\n", 0, match.start()) + 1, match[0])
        for name, content in contents.items()
        for match in re.finditer(
            r"[^\n]+(?:\n[^\n]+)*", re.sub(r"\r\n?", "\n", content)
        )
    ]


def test_index_stores_exact_offsets_and_fetches_records_unchanged(
    spark, tmp_path, output, tiny_splits
):
    reviews = "\r\n\r\n".join(
        [
            make_review(ending="\r\n"),
            make_review(user="unknown"),
            make_review("É", user=None, ending="\r"),
        ]
    )
    contents = {
        "a b": make_irregular_text(1, ["\n", "\r\n", "\r"]),
        "b": make_irregular_text(2, ["\r"]),
        "c": f"\ufeff{reviews}\r",
    }
    expected = []
    for name, content in contents.items():
        write_text(tmp_path / "dump" / name, content)
        raw_bytes = content.encode()
        for match in re.compile(rb"[^\r\n]+(?:(?:\r\n?|\n)[^\r\n]+)*").finditer(
            raw_bytes, 3 * (name == "c")
        ):
            first_line = len(re.split(rb"\r\n?|\n", raw_bytes[: match.start()]))
            expected.append(
                (match.start(), len(match[0]), first_line, match[0].decode())
            )
    index_df = seek.index_dump(spark, f"{tmp_path}/dump", output)
    assert [row[1:4] for row in collect_sorted(index_df)] == [
        row[:3] for row in expected
    ]
    assert [row[4:] for row in collect_sorted(index_df)[-3:]] == [
        ("P1", "usable"),
        ("P1", "anonymous"),
        ("É", "malformed"),
    ]
    fetched = collect_sorted(
        seek.fetch_records(spark, f"{output}/index", f"{tmp_path}/fetched")
    )
    assert [row[2] for row in fetched] == [row[3] for row in expected]
    assert collect_sorted(
        spark.read.parquet(f"{output}/quarantine").drop("reason")
    ) == [*fetched[:-3], fetched[-1]]


@pytest.mark.parametrize("pattern", ["", "*.txt"])
def test_reads_empty_and_hidden_files(spark, tmp_path, pattern):
    contents = {
        ".c.txt": "c",
        "_b.txt": "b\r",
        "_empty.txt": "",
        "a 1.txt": "a\n",
        "empty 2.txt": "",
    }
    for name, content in (contents | {"_SUCCESS": ""}).items():
        write_text(tmp_path / name, content)
    files = collect_sorted(text.read_whole_files(spark, f"{tmp_path}/{pattern}"))
    assert files == [
        (f"file:{tmp_path}/{name.replace(' ', '%20')}", content)
        for name, content in contents.items()
    ]


def test_reads_compressed_dump_with_invalid_utf8(spark, tmp_path):
    # Encode as Latin-1 to deliberately produce invalid UTF-8.
    dump = "\n\n".join(
        make_review(user=f"U{n}", text="café") for n in range(300)
    ).encode("latin-1")
    (tmp_path / "dump.txt.gz").write_bytes(gzip.compress(dump))
    users_df = dumps.read_reviews(spark, f"{tmp_path}/*.gz").select("user_id")
    assert collect_sorted(users_df) == sorted((f"U{n}",) for n in range(300))


def test_line_numbers_are_contiguous_across_splits_and_files(
    spark, tmp_path, tiny_splits
):
    contents = {
        "a": make_irregular_text(3, ["\n", "\r\n"]),
        "b": make_irregular_text(4, ["\r"]),
    }
    for name, content in contents.items():
        write_text(tmp_path / name, content)
    lines = [line for content in contents.values() for line in content.splitlines()]
    assert collect_sorted(text.read_query_items(spark, str(tmp_path))) == list(
        enumerate(lines, 1)
    )


def test_publish_does_not_overwrite_existing_output(spark, tmp_path):
    write_text(tmp_path / "output" / "earlier", "keep me")
    with pytest.raises(FileExistsError):
        folders.publish(spark, f"{tmp_path}/output", rows=spark.range(3))
    assert [path.name for path in tmp_path.rglob("*")] == ["output", "earlier"]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(PySparkException):
        failing_df = spark.range(3).select(
            F.raise_error("stop").cast("int").alias("id")
        )
        folders.publish(
            spark, f"{tmp_path}/output", good=spark.range(3), bad=failing_df
        )
    assert list(tmp_path.iterdir()) == []


def test_concurrent_publish_rejects_slower_writer(spark, tmp_path, output):
    with pytest.raises(FileExistsError), folders.publishing(
        spark, output
    ) as staging_dir:
        folders.write_parts(staging_dir, slow=spark.range(1))
        folders.publish(spark, output, fast=spark.range(1))
    assert sorted(folders.list_child_names(spark, output)) == ["_SUCCESS", "fast"]
    assert folders.list_child_names(spark, str(tmp_path)) == ["output"]


def test_upserts_replace_rows_across_snapshots(spark, output):
    table = VersionedTable(
        spark, output, "name STRING, n INT", key=["name"], snapshot_every=2
    )
    expected = {}
    assert collect_sorted(table.read()) == []
    for changes in ({"a": 1, "b": 1}, {"b": 2}, {}, {"c": 4, "a": 4}, {"c": 5}):
        table.commit(
            table.next_version(), create_df(spark, changes.items(), table.schema)
        )
        expected |= changes
        assert dict(collect_sorted(table.read())) == expected
    assert collect_sorted(table.read(since=3)) == [("a", 4), ("c", 5)]
    assert collect_sorted(VersionedTable.open(spark, output).read(before=3)) == [
        ("a", 1),
        ("b", 2),
    ]


def test_appends_are_compacted_without_rewriting_older_snapshots(spark, output):
    table = VersionedTable(spark, output, "id BIGINT", snapshot_every=2)
    for version in range(7):
        table.commit(
            version, spark.range(8 * version, 8 * version + 8, numPartitions=4)
        )
    assert collect_sorted(table.read()) == list(zip(range(56)))
    assert len(table.read(before=6).inputFiles()) == 2
    assert spark.read.parquet(f"{table.folder(5, 'snapshot')}/rows").count() == 16


def test_version_and_side_outputs_are_committed_exactly_once(spark, output):
    table = VersionedTable(spark, output, "id BIGINT")
    table.commit(0, spark.range(2), notes=spark.range(10, 11))
    table.commit(1, spark.range(1), notes=spark.range(11, 12))
    with pytest.raises(FileExistsError):
        table.commit(1, spark.range(5), notes=spark.range(5))
    assert collect_sorted(table.read()) == [(0,), (0,), (1,)]
    assert collect_sorted(table.side_output("notes", "id BIGINT")) == [(10,), (11,)]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert scratch.scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
