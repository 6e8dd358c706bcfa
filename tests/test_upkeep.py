"""Step-by-step tests of the release and user erasure workflows on small synthetic files."""

import pytest

from itemsim.plans import erasure, release
from itemsim.plans.intake import MalformedInputError
from itemsim.sources.releases import ReleaseStore
from tests.support import (
    assert_close,
    make_review,
    collect_sorted,
    write_table,
    write_text,
    read_output_lines,
)


def test_incremental_releases_and_rollback(spark, tmp_path, output, monkeypatch):
    ratings_path = write_text(
        tmp_path / "ratings.txt", "header\n97,65,5\n97,66,4\n97,67,five\n98,65,3"
    )
    dictionary_path = write_text(tmp_path / "names.txt", "97,a\n100,d")
    queries_path = write_text(tmp_path / "items.txt", "a\nc\nd")
    release.import_release(
        spark,
        ratings_path,
        dictionary_path,
        write_table(tmp_path, "product_factors", []),
        output,
    )
    store = ReleaseStore(spark, output)
    first_reviews = [make_review("b", "B"), make_review("c", "A"), make_review(None)]

    def run_release(dump_name: str, reviews: list[str]) -> list[tuple]:
        neighbours_df = release.release_dump(
            spark,
            write_text(tmp_path / dump_name, "\n\n".join(reviews)),
            queries_path,
            output,
        )
        return collect_sorted(
            neighbours_df.select("query_product_id", "product_hash", "product_id")
        )

    def read_serving_column(table: str, column: str) -> list:
        return [
            value
            for (value,) in collect_sorted(
                spark.read.parquet(f"{store.serving().folder}/{table}").select(column)
            )
        ]

    assert read_serving_column("quarantine", "line_text") == ["header"]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ReleaseStore, "switch", lambda *_: 1 / 0)
        run_release("first", first_reviews)
    assert store.serving().number == 0

    assert (
        run_release("first", first_reviews)
        == run_release("again", first_reviews[::-1])
        == [("a", 98, None)]
    )
    assert store.serving().number == 2 and read_serving_column(
        "pending_ids", "product_id"
    ) == ["b", "c"]
    assert (
        read_serving_column("quarantine", "reason"),
        read_serving_column("bad_scores", "score_text"),
    ) == (["no_product"], ["five"])
    assert read_serving_column("skipped", "status") == ["unknown", "untrained"]

    second_neighbours = run_release("second", [make_review("c", "B")])
    assert second_neighbours == [
        ("a", 98, None),
        ("a", 99, "c"),
        ("c", 97, "a"),
        ("c", 98, None),
    ]
    for expected_release in (2, 0):
        release.roll_back(spark, output)
        assert store.serving().number == expected_release
    with pytest.raises(ValueError):
        release.roll_back(spark, output)


def test_erasure_rewrites_all_tables_and_is_idempotent(spark, tmp_path):
    rating_lines = [
        "1,1,5",
        "2,9,1",
        "2,1,5",
        "2,1,5",
        "3,9,1",
        "3,1,2.02",
        "3,1,2.020",
        "4,9,1",
        "4,2,3",
        "4,3,3",
        "4,9",
    ]
    input_paths = (
        write_text(tmp_path / "ratings.txt", "\n".join(rating_lines)),
        write_text(tmp_path / "names.txt", "3,c\n2,b\n1,a"),
        write_table(
            tmp_path, "product_factors", [(n, [1.0, 1.0, 1.0]) for n in range(1, 6)]
        ),
        write_table(
            tmp_path, "user_factors", [(1, [1.0, 0.0, 0.0]), (9, [0.0, 1.0, 0.0])]
        ),
    )
    requests_path = write_text(tmp_path / "requests.txt", "9\n\n9\n77")
    first_output = f"{tmp_path}/once"
    second_output = f"{tmp_path}/twice"
    assert_close(
        collect_sorted(
            erasure.erase_listed_users(spark, requests_path, *input_paths, first_output)
        ),
        [
            (1, 0, 1, "untouched", 1.0, 1.0, 1.0),
            (2, 1, 2, "dropped", None, None, None),
            (3, 1, 2, "refitted", 2.0, 0.0, 0.0),
            (4, 1, 2, "untrained", None, None, None),
        ],
    )
    rewritten_paths = [
        f"{first_output}/{name}"
        for name in ("ratings", "dictionary", "products", "users")
    ]
    erasure.erase_listed_users(spark, requests_path, *rewritten_paths, second_output)
    for folder in (first_output, second_output):
        assert sorted(read_output_lines(f"{folder}/ratings")) == [
            "1,1,5",
            "3,1,2.02",
            "3,1,2.020",
            "4,2,3",
            "4,3,3",
        ]
        assert read_output_lines(f"{folder}/dictionary") == ["3,c", "1,a"]
        assert collect_sorted(spark.read.parquet(f"{folder}/users")) == [(1, [1, 0, 0])]
        assert collect_sorted(spark.read.parquet(f"{folder}/products")) == [
            (1, [1, 1, 1]),
            (3, [2, 0, 0]),
            (5, [1, 1, 1]),
        ]
    with pytest.raises(MalformedInputError):
        erasure.erase_listed_users(
            spark,
            write_text(tmp_path / "bad.txt", "nine"),
            *input_paths,
            f"{tmp_path}/refused",
        )
