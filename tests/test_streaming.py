"""Streaming results match batch results regardless of arrival order, micro-batch boundaries, or restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from itemsim.operators.als import AlsSettings
from itemsim.operators.reviews import QUARANTINE_SCHEMA
from itemsim.operators.serving import SKIPPED_SCHEMA
from itemsim.queries import streams
from itemsim.sources.versioned import VersionedTable
from itemsim.streaming import model, ratings, retraining, reviews
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_events,
    timestamp_at_hour,
    make_records,
    make_review,
    collect_sorted,
    write_table,
    write_text,
    read_output_lines,
)

SOURCE_TABLE_BY_QUERY = {
    "stream_ratings_preprocess": "review_records",
    "stream_id_dictionary": "review_records",
    "stream_intake_monitor": "review_records",
    "stream_latest_ratings": "rating_events",
    "stream_daily_product_ratings": "rating_events",
    "stream_similar_products": "query_items",
    "stream_model_error": "rating_events",
    "stream_user_vectors": "rating_events",
}


@contextmanager
def stopped(monkeypatch, after_commit: bool):
    """Inject a failure just before or after the table commit and expect the stream to fail.

    With `after_commit`, the batch is committed to the table but not yet to Spark's checkpoint.
    """
    original_commit = VersionedTable.commit

    def failing_commit(*args, **side_outputs):
        if after_commit:
            original_commit(*args, **side_outputs)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(VersionedTable, "commit", failing_commit)
        yield


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_QUERY)
def test_stream_matches_sql_across_restarts_and_micro_batches(
    spark, tmp_path, output, monkeypatch, name
):
    full_dir = write_edge_case_tables(tmp_path / "complete", seed=1)
    input_dir = tmp_path / "arrived"
    delayed_file = next((full_dir / f"{SOURCE_TABLE_BY_QUERY[name]}.parquet").iterdir())
    shutil.copytree(
        full_dir, input_dir, ignore=shutil.ignore_patterns(delayed_file.name)
    )
    monkeypatch.setattr(streams, "scratch_path", lambda *_: output)
    run_stream = partial(getattr(streams, name), spark, str(input_dir))

    run_stream()
    shutil.copy(delayed_file, input_dir / delayed_file.parent.name)
    for after_commit in (False, True):
        with stopped(monkeypatch, after_commit):
            run_stream()
    write_table(input_dir, SOURCE_TABLE_BY_QUERY[name], [])
    assert_matches_sql(run_stream(), getattr(streams, f"{name.upper()}_SQL"), full_dir)


def test_state_is_preserved_after_batch_replay(spark, tmp_path, output, monkeypatch):
    source = write_table(
        tmp_path, "rating_events", make_events([(1, 1, 2.0), (1, 1, 5.0)])
    )
    with stopped(monkeypatch, after_commit=True):
        ratings.stream_current_ratings(spark, source, output)
    write_table(
        tmp_path,
        "rating_events",
        [*make_events([(1, 1, 2.0)]), (9, 1, 1, 1.0, None, timestamp_at_hour(99))],
    )
    assert collect_sorted(ratings.stream_current_ratings(spark, source, output)) == [
        (1, 1, 1, 5.0, timestamp_at_hour(1), 3)
    ]


def test_buffers_ratings_until_min_reviews_and_quarantines_malformed_records(
    spark, tmp_path, output
):
    records = make_records(
        [make_review(user=user) for user in ("A", None, "A", "B", "C", None, "D", "A")]
    )
    output_counts = []
    for start in range(0, len(records), 2):
        source = write_table(tmp_path, "review_records", records[start : start + 2])
        output_counts.append(
            reviews.stream_ratings(spark, source, output, min_reviews=3).count()
        )
    assert output_counts == [0, 0, 3, 4]
    quarantine_df = VersionedTable.open(spark, output).side_output(
        "quarantine", QUARANTINE_SCHEMA
    )
    assert collect_sorted(quarantine_df) == [
        (record_id, "books", "no_user", make_review(user=None)) for record_id in (1, 5)
    ]


@pytest.mark.parametrize(
    "name", ["stream_ratings_preprocess", "stream_id_dictionary", "stream_user_vectors"]
)
def test_micro_batch_does_not_read_previous_output(
    spark, tmp_path, output, monkeypatch, name
):
    full_dir = write_edge_case_tables(tmp_path / "complete")
    input_dir = tmp_path / "arrived"
    delayed_file = next((full_dir / f"{SOURCE_TABLE_BY_QUERY[name]}.parquet").iterdir())
    shutil.copytree(
        full_dir, input_dir, ignore=shutil.ignore_patterns(delayed_file.name)
    )
    monkeypatch.setattr(streams, "scratch_path", lambda *_: output)
    monkeypatch.setattr(model, "MAX_BROADCAST_BYTES", 0)
    getattr(streams, name)(spark, str(input_dir))

    original_contents = {
        file: file.read_bytes() for file in Path(output).rglob("part-*.parquet")
    }
    for file in original_contents:
        file.write_text("unreadable on purpose")
    shutil.copy(delayed_file, input_dir / delayed_file.parent.name)
    getattr(streams, name)(spark, str(input_dir))
    for file, content in original_contents.items():
        file.write_bytes(content)
    result_df = VersionedTable.open(spark, output).read().drop("features")
    assert_matches_sql(result_df, getattr(streams, f"{name.upper()}_SQL"), full_dir)


def test_stream_dumps_writes_each_line_exactly_once(
    spark, tmp_path, output, monkeypatch
):
    def ingest_dump(name: str, *texts: str) -> None:
        write_text(tmp_path / "dumps" / name, "\r\n\r\n".join(texts))
        reviews.stream_dumps(spark, f"{tmp_path}/dumps", output)

    def read_lines(name: str) -> list[str]:
        return sorted(
            line
            for folder in Path(output, name).glob("commit-*/lines")
            for line in read_output_lines(folder)
        )

    ingest_dump(
        "1",
        make_review("a", "A"),
        make_review("a", "A"),
        make_review("b", "A"),
        make_review("c", None),
    )
    assert (read_lines("ratings"), read_lines("dictionary")) == ([], ["97,a"])
    with stopped(monkeypatch, after_commit=True):
        ingest_dump("2", make_review("a", "B"), make_review("c", "A"))
    ingest_dump(
        "3", make_review("a", "A"), make_review("a", "C"), make_review("c", "A")
    )
    assert (read_lines("ratings"), read_lines("dictionary")) == (
        ["97,65,5.0", "97,66,5.0", "97,67,5.0"],
        ["97,a", "99,c"],
    )
    (rejected,) = (
        VersionedTable.open(spark, f"{output}/ratings")
        .side_output("quarantine", QUARANTINE_SCHEMA)
        .collect()
    )
    assert (
        Path(rejected.dump_name).name,
        rejected.record_id,
        rejected.record_text,
    ) == ("1", 4, make_review("c", None))


def test_only_ratings_delayed_over_a_week_go_to_late_table(spark, tmp_path, output):
    rows = [
        (event_id, 1, 1, 4.0, timestamp_at_hour(0), timestamp_at_hour(delay))
        for event_id, delay in enumerate((-5, 168, 168.001))
    ]
    daily_df = ratings.stream_daily_ratings(
        spark, write_table(tmp_path, "rating_events", rows * 2), output
    )
    assert collect_sorted(daily_df) == [(1, timestamp_at_hour(0).date(), 2, 4.0, 1)]
    assert (
        collect_sorted(VersionedTable.open(spark, f"{output}/late").read()) == rows[2:]
    )


def test_skipped_queries_are_reported(spark, tmp_path, output):
    product_factors_path = write_table(
        tmp_path, "product_factors", [(1, [1, 0, 0]), (2, [2, 0, 0])]
    )
    queries_path = write_table(tmp_path, "query_items", enumerate(["a", "c", None]))
    recommendations_df = model.stream_answers(
        spark,
        product_factors_path,
        write_text(tmp_path / "names.txt", "1,a\n2,b\n3,c"),
        queries_path,
        output,
    )
    assert collect_sorted(recommendations_df) == [(0, "a", 1, 2, "b", 2.0)]
    skipped_df = VersionedTable.open(spark, output).side_output(
        "skipped", SKIPPED_SCHEMA
    )
    assert collect_sorted(skipped_df) == [
        (1, "c", 3, "untrained"),
        (2, None, None, "unknown"),
    ]


def test_running_stream_ingests_files_regardless_of_age(spark, tmp_path, output):
    source = write_table(tmp_path, "review_records", make_records([make_review()]))
    (late_file,) = os.scandir(
        write_table(tmp_path / "late", "review_records", make_records([None]))
    )
    os.utime(late_file, (0, 0))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            reviews.stream_intake_counts,
            spark,
            source,
            output,
            interval="100 milliseconds",
        )
        try:
            while not (
                future.done()
                or VersionedTable(spark, output, reviews.INTAKE_SCHEMA).has(0)
            ):
                time.sleep(0.1)
            shutil.move(late_file, source)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted(future.result()) == [(timestamp_at_hour(0), 2, 0, 1, 1)]


def test_resuming_table_without_checkpoint_raises(spark, tmp_path, output):
    VersionedTable(spark, output, "id BIGINT").commit(0, spark.range(1))
    with pytest.raises(FileExistsError, match="no stream checkpoint"):
        reviews.stream_intake_counts(
            spark, write_table(tmp_path, "review_records", []), output
        )


def test_only_a_better_model_is_published(spark, tmp_path, output):
    rng = np.random.default_rng(0)
    product_factors = rng.uniform(0.5, 1.2, (20, 3))
    user_factors = rng.uniform(0.5, 1.2, (50, 3))
    product_factors_path = write_table(
        tmp_path, "product_factors", enumerate(product_factors.tolist())
    )
    user_factors_path = write_table(
        tmp_path, "user_factors", enumerate(user_factors.tolist())
    )
    pairs = [
        (product, user)
        for user in range(50)
        for product in rng.choice(20, 15, replace=False).tolist()
    ]
    # The stored model fits the first half of the events exactly; in the second half, all users rate two stars higher.
    events = make_events(
        [
            (product, user, product_factors[product] @ user_factors[user] + shift)
            for shift in (0, 2)
            for product, user in pairs
        ]
    )

    def run_retraining(new_events: list[tuple]) -> list[tuple]:
        source = write_table(tmp_path, "rating_events", new_events)
        settings = AlsSettings(iterations=5, reg=0.1)
        trials_df = retraining.stream_retraining(
            spark, source, product_factors_path, user_factors_path, output, settings
        )
        return collect_sorted(trials_df.select("batch_no", "is_published"))

    assert run_retraining(events[:750]) == [(0, False)]
    assert retraining.get_serving_folder(retraining.trials_table(spark, output)) is None
    assert run_retraining(events[740:760]) == [(0, False)]
    assert run_retraining(events[760:]) == [(0, False), (2, True)]
    serving_dir = retraining.get_serving_folder(retraining.trials_table(spark, output))
    assert spark.read.parquet(f"{serving_dir}/neighbours").count() == 200


def test_small_dump_files_are_packed_into_fewer_tasks(spark, tmp_path, output):
    sc, n_files = spark.sparkContext, 120

    def run_marker_stage() -> int:
        return (
            sc.parallelize([0], 1)
            .map(lambda _: TaskContext.get().stageId())
            .collect()[0]
        )

    for i in range(n_files):
        write_text(tmp_path / "uploads" / f"{i}.txt", make_review(user=f"U{i}"))
    first_stage_id = run_marker_stage()
    reviews.stream_dumps(spark, str(tmp_path / "uploads"), output)
    stages = map(
        sc.statusTracker().getStageInfo, range(first_stage_id, run_marker_stage())
    )
    assert max(stage.numTasks for stage in stages if stage) < n_files / 4
    assert VersionedTable.open(spark, f"{output}/ratings").read().count() == n_files
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
