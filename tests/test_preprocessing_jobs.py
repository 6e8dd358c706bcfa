"""Tests for the jobs that turn raw text into ratings, dictionary and quarantine outputs."""

import pytest

from itemsim.plans import intake, merge, preprocess
from itemsim.sources import folders
from itemsim.sources.text import read_dictionary
from tests.support import (
    make_records,
    make_review,
    collect_sorted,
    string_hash,
    write_table,
    write_text,
    read_output_lines,
)

DUMP = [
    *[make_review("two-users", user) for user in ("U1", "U2")],
    *[make_review("repeated")] * 2,
    *[make_review("two-spellings", score=score) for score in ("5", "5.0")],
    *[make_review("anonymous", user) for user in ("U1", "unknown", "unknown7")],
    *[make_review("merged-users", user) for user in ("Aa", "BB")],
    *[make_review("unscored", user, score=None) for user in ("U1", "U2")],
    *[
        make_review("with,comma", user, score="4,5", text="review/userId: unknown")
        for user in ("U1", "U2")
    ],
    make_review("Aa", "U1", text="A text with\n\nan empty line"),
    make_review("BB", "U2"),
    make_review(None),
]
RATINGS = [
    ("two-users", "U1", "5.0"),
    ("two-users", "U2", "5.0"),
    ("two-spellings", "U1", "5"),
    ("two-spellings", "U1", "5.0"),
    ("with,comma", "U1", "4,5"),
    ("with,comma", "U2", "4,5"),
    ("Aa", "U1", "5.0"),
    ("BB", "U2", "5.0"),
]
DICTIONARY_IDS = [
    "merged-users",
    "repeated",
    "two-spellings",
    "two-users",
    "unscored",
    "with,comma",
]


def hash_triples(triples) -> list[tuple]:
    return sorted(
        (string_hash(product), string_hash(user), score)
        for product, user, score in triples
    )


def write_dump_file(path, reviews, line_ending="\n") -> str:
    return write_text(
        path, "".join(f"{review}\n\n" for review in reviews).replace("\n", line_ending)
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_ratings_job(spark, tmp_path, output, ending):
    ratings_df = preprocess.preprocess_ratings(
        spark, write_dump_file(tmp_path / "dump.txt", DUMP, ending), output
    )
    assert collect_sorted(ratings_df) == hash_triples(RATINGS)
    assert sorted(read_output_lines(f"{output}/ratings")) == sorted(
        "{},{},{}".format(*row) for row in hash_triples(RATINGS)
    )
    assert collect_sorted(
        spark.read.parquet(f"{output}/quarantine").select("reason", "record_text")
    ) == [
        ("no_product", "an empty line"),
        ("no_product", make_review(None)),
        ("no_score", make_review("unscored", "U1", score=None)),
        ("no_score", make_review("unscored", "U2", score=None)),
    ]


def test_duplicate_dump_leaves_ratings_unchanged_but_adds_dictionary_entries(
    spark, tmp_path
):
    write_dump_file(tmp_path / "dumps" / "first.txt", DUMP)
    write_dump_file(tmp_path / "dumps" / "second.txt", reversed(DUMP))
    assert collect_sorted(
        preprocess.preprocess_ratings(spark, f"{tmp_path}/dumps", f"{tmp_path}/ratings")
    ) == hash_triples(RATINGS)
    dictionary_df = preprocess.build_dictionary(
        spark, f"{tmp_path}/dumps", f"{tmp_path}/names"
    )
    assert {product_id for _, product_id in collect_sorted(dictionary_df)} == {
        *DICTIONARY_IDS,
        "Aa",
        "BB",
        "anonymous",
    }
    assert (2112, "BB") in collect_sorted(
        read_dictionary(spark, f"{tmp_path}/names/dictionary").by_hash
    )


@pytest.mark.parametrize("min_reviews, n_ratings", [(1, 11), (3, 0), (5000, 0)])
def test_min_reviews_is_configurable(spark, tmp_path, output, min_reviews, n_ratings):
    dump_path = write_table(tmp_path, "review_records", make_records(DUMP))
    assert (
        preprocess.preprocess_ratings(spark, dump_path, output, min_reviews).count()
        == n_ratings
    )


def test_extra_tags_are_appended_and_included_in_deduplication_key(
    spark, tmp_path, output
):
    dump_path = write_dump_file(
        tmp_path / "dump.txt",
        [make_review("A", "B", title=title) for title in ("First", "First", None)],
    )
    preprocess.preprocess_ratings(
        spark, dump_path, output, extra_tags=["product/title", "review/userId"]
    )
    assert sorted(read_output_lines(f"{output}/ratings")) == [
        "65,66,5.0,,B",
        "65,66,5.0,First,B",
    ]


def test_dictionary_job(spark, tmp_path, output):
    preprocess.build_dictionary(
        spark, write_dump_file(tmp_path / "dump.txt", DUMP), output
    )
    assert read_output_lines(f"{output}/dictionary") == [
        f"{string_hash(name)},{name}" for name in DICTIONARY_IDS
    ]
    assert (
        collect_sorted(spark.read.parquet(f"{output}/quarantine").select("reason"))
        == [("no_product",)] * 2
    )


def test_exported_table_produces_same_ratings(spark, tmp_path, output):
    table_path = write_table(
        tmp_path, "review_records", make_records([None, "", "junk\r", *DUMP])
    )
    intake.export_dump(spark, table_path, f"{tmp_path}/text")
    assert collect_sorted(
        preprocess.preprocess_ratings(spark, f"{tmp_path}/text/dump", output)
    ) == hash_triples(RATINGS)


def test_dense_ids_avoid_hash_collisions(spark, tmp_path, output):
    dump_path = write_dump_file(
        tmp_path / "dump.txt",
        [make_review(product, user) for product in "éZ" for user in ("BB", "Aa")],
    )
    assert preprocess.number_ratings(spark, dump_path, output).count() == 4
    assert collect_sorted(spark.read.parquet(f"{output}/products")) == [
        (0, "Z"),
        (1, "é"),
    ]
    assert collect_sorted(spark.read.parquet(f"{output}/users")) == [
        (0, "Aa"),
        (1, "BB"),
    ]


def test_extracted_columns_match_tag_mapping(spark, tmp_path, output):
    dump_path = write_dump_file(
        tmp_path / "dump.txt",
        [
            make_review(text="one\ntwo"),
            make_review(user="unknown", score=None, text=None),
        ],
    )
    intake.extract_reviews(
        spark, dump_path, output, {"stars": "review/score", "name": "product/title"}
    )
    reviews_df = spark.read.parquet(f"{output}/reviews").drop("record_id", "dump_name")
    assert reviews_df.columns == ["stars", "name", "review_text", "is_anonymous"]
    assert collect_sorted(reviews_df) == [
        (None, "A title", None, True),
        ("5.0", "A title", "one\ntwo", False),
    ]


def test_validation_preserves_raw_text_and_strict_mode_allows_only_anonymous_rejects(
    spark, tmp_path, output
):
    clean_path = write_dump_file(
        tmp_path / "clean.txt", [make_review(), make_review(user="unknown")]
    )
    rejected_df = intake.screen_reviews(
        spark, clean_path, f"{tmp_path}/screened", strict=True
    )
    assert collect_sorted(rejected_df.select("reason", "record_text")) == [
        ("anonymous", make_review(user="unknown"))
    ]
    with pytest.raises(intake.MalformedInputError, match="bad_score"):
        intake.screen_reviews(
            spark,
            write_dump_file(tmp_path / "bad.txt", [make_review(score="five")]),
            output,
            strict=True,
        )
    assert not folders.exists(spark, output)


@pytest.mark.parametrize(
    "pattern, n_files", [("in", 3), ("in/*.txt", 2), ("in/a.txt", 1)]
)
def test_reads_uploads_from_directory_glob_or_file(
    spark, tmp_path, output, pattern, n_files
):
    for name, content in {
        "a.txt": "a\r\n\r\nb",
        "b.txt": "a\r\rb\r",
        "c.dump": "a\n\rb\n",
    }.items():
        write_text(tmp_path / "in" / name, content)
    files_df = intake.normalise_uploads(spark, f"{tmp_path}/{pattern}", output)
    assert (
        collect_sorted(files_df.select("n_lines", "n_records", "clean_text"))
        == [(3, 2, "a\n\nb\n")] * n_files
    )
    assert read_output_lines(f"{output}/dump") == ["a", "", "b", ""] * n_files


def test_fixed_records_from_text_files(spark, tmp_path, output):
    write_text(tmp_path / "in" / "a", "1\r\n\r\n3456\r\n")
    write_text(tmp_path / "in" / "b", "éé\ny")
    records_df = intake.cut_fixed_records(
        spark, f"{tmp_path}/in", output, lines_per_record=2, max_line_bytes=3
    )
    expected = [(1, "1\n\n", 0, 0), (1, "é\ny\n", 2, 0), (2, "345\n", 1, 5)]
    assert (
        collect_sorted(
            records_df.select(
                "record_no", "record_text", "bytes_dropped", "byte_offset"
            )
        )
        == expected
    )


def test_load_ratings_quarantines_invalid_lines(spark, tmp_path, output):
    ratings_path = write_text(
        tmp_path / "ratings.txt", "1,2,5\n5,8,x\r\n\n -3 ,4,2.5,extra\n"
    )
    assert collect_sorted(
        intake.load_ratings(spark, ratings_path, output).select("line_no")
    ) == [(1,), (2,), (3,), (4,)]
    assert collect_sorted(spark.read.parquet(f"{output}/ratings")) == [
        (-3, 4, 2.5),
        (1, 2, 5.0),
    ]
    quarantine_df = spark.read.parquet(f"{output}/quarantine").drop("file_name")
    assert collect_sorted(quarantine_df) == [
        (2, "bad_rating", "5,8,x"),
        (3, "too_few_fields", ""),
    ]
    with pytest.raises(intake.MalformedInputError):
        intake.load_ratings(spark, ratings_path, f"{tmp_path}/strict", strict=True)


def test_load_dictionary_writes_lookups_and_quarantine(spark, tmp_path, output):
    intake.load_dictionary(
        spark,
        write_text(tmp_path / "names.txt", "1,b\n1,a\n2,b,cut\nhash,id\n"),
        output,
    )
    assert collect_sorted(spark.read.parquet(f"{output}/by_id")) == [("a", 1), ("b", 2)]
    assert collect_sorted(spark.read.parquet(f"{output}/by_hash")) == [
        (1, "a"),
        (2, "b"),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{output}/quarantine").select("line_text")
    ) == [("hash,id",)]


def test_pending_rating_is_published_by_later_merge(spark, tmp_path, output):
    table_path = f"{tmp_path}/table"
    stored_ratings = [(1, 1, "5"), (1, 2, "4")]
    first_dump, second_dump = (
        write_dump_file(tmp_path / user, [make_review("P", user), make_review(None)])
        for user in ("U1", "U2")
    )
    merge.import_ratings(
        spark,
        write_text(tmp_path / "ratings.txt", "1,1,5\n1,2,4\n1,2,4\nbroken\n"),
        table_path,
    )
    assert collect_sorted(merge.merge_ratings(spark, first_dump, table_path)) == [
        (*triple, "stored") for triple in stored_ratings
    ]
    expected = sorted(
        stored_ratings + hash_triples([("P", "U1", "5.0"), ("P", "U2", "5.0")])
    )
    for _ in range(2):
        assert (
            collect_sorted(
                merge.merge_ratings(spark, second_dump, table_path).drop("origin")
            )
            == expected
        )
        assert collect_sorted(merge.ratings_table(spark, table_path).read()) == expected
    table = merge.ratings_table(spark, table_path)
    assert [
        spark.read.parquet(f"{table.folder(version)}/quarantine").count()
        for version in (0, 1)
    ] == [1, 1]
    merge.export_ratings(spark, table_path, output)
    assert sorted(read_output_lines(f"{output}/ratings")) == [
        "{},{},{}".format(*triple) for triple in expected
    ]


def test_dictionary_merge_repairs_hashes_and_is_atomic_and_idempotent(
    spark, tmp_path, output, monkeypatch
):
    table_path = f"{tmp_path}/table"
    dump_path = write_dump_file(
        tmp_path / "dump.txt", [make_review("A"), make_review("C")] * 2
    )
    merge.import_dictionary(
        spark, write_text(tmp_path / "names.txt", "7,A\n66,B\n"), table_path
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders, "write_note", lambda *_: 1 / 0)
        merge.merge_dictionary(spark, dump_path, table_path)
    assert collect_sorted(merge.dictionary_table(spark, table_path).read()) == [
        (7, "A"),
        (66, "B"),
    ]
    assert collect_sorted(merge.merge_dictionary(spark, dump_path, table_path)) == [
        ("A", 65, "updated"),
        ("B", 66, "kept"),
        ("C", 67, "inserted"),
    ]
    assert (
        collect_sorted(
            merge.merge_dictionary(spark, dump_path, table_path).select("action")
        )
        == [("kept",)] * 3
    )
    merge.export_dictionary(spark, table_path, output)
    assert read_output_lines(f"{output}/dictionary") == ["65,A", "66,B", "67,C"]
