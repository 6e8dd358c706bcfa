"""Tests for the serving jobs that produce neighbour lists."""

import random
from pathlib import Path

import numpy as np
import pytest

from itemsim.operators.neighbour_lists import unpack_neighbours
from itemsim.operators.search import Ranking
from itemsim.plans import serving
from itemsim.plans.intake import MalformedInputError
from itemsim.sources import folders
from tests.support import (
    make_review,
    collect_sorted,
    string_hash,
    write_table,
    write_text,
)

PRODUCT_IDS = [f"P{number}" for number in range(40)]


def ratings() -> list[tuple[str, str, int]]:
    rng = random.Random(0)
    return [
        (product_id, f"U{user}", rng.randint(1, 5))
        for product_id in PRODUCT_IDS
        for user in rng.sample(range(30), 5)
    ]


def assert_exact_neighbours(
    neighbours_df, products_df, ids_by_hash: dict[int, str], queries: dict[int, str]
) -> None:
    """Assert that each query lists its top 10 other products by positive dot product, with hashes resolved to IDs."""
    vectors = {
        row.product_hash: np.array(row.features) for row in products_df.collect()
    }
    expected = []
    for query_no, product_id in queries.items():
        query_hash = string_hash(product_id)
        top_k = sorted(
            (-vectors[query_hash] @ vector, product_hash)
            for product_hash, vector in vectors.items()
            if product_hash != query_hash
        )[:10]
        neighbour_hashes = [
            product_hash for negated_score, product_hash in top_k if negated_score < 0
        ]
        expected += [
            (query_no, product_id, rank, product_hash, ids_by_hash.get(product_hash))
            for rank, product_hash in enumerate(neighbour_hashes, 1)
        ]
    assert expected
    assert (
        collect_sorted(
            neighbours_df.select(
                "query_no", "query_product_id", "rank", "product_hash", "product_id"
            )
        )
        == expected
    )
    for row in neighbours_df.collect():
        assert row.similarity == pytest.approx(np.dot(row.query_features, row.features))


@pytest.fixture
def text_files(tmp_path) -> list[str]:
    rating_lines = [
        f"{string_hash(product_id)},{string_hash(user)},{score}"
        for product_id, user, score in ratings()
    ]
    dictionary_lines = [
        f"{string_hash(product_id)},{product_id}"
        for product_id in [*PRODUCT_IDS[:30], "unrated"]
    ]
    contents = (
        [*rating_lines, "1,2,x"],
        ["hash,id", *dictionary_lines],
        ["P3", "nowhere", "unrated", "P7", "", "P3"],
    )
    return [
        write_text(tmp_path / f"{index}.txt", "\n".join(content))
        for index, content in enumerate(contents)
    ]


@pytest.fixture
def flow_inputs(tmp_path) -> tuple[str, str]:
    unusable_reviews = [
        make_review("unrated"),
        make_review("unrated"),
        make_review("P1", score="five"),
        make_review(user=None),
    ]
    dump = "\n\n".join(
        [make_review(*rating) for rating in ratings()] + unusable_reviews
    )
    return write_text(tmp_path / "dump.txt", dump), write_text(
        tmp_path / "items.txt", "P3\nnowhere\nunrated\n"
    )


def test_strict_training_fails_on_an_invalid_line(spark, text_files, output):
    with pytest.raises(MalformedInputError):
        serving.train_and_serve(spark, *text_files, output, strict=True)
    assert not Path(output).exists()


def test_serves_queries_from_stored_model(spark, tmp_path, output):
    vectors = {1: [1, 0, 0], 2: [2, 0, 0], 3: [2, 1, 0], 4: [-1, 0, 0], 5: [0, 0, 0]}
    factors_path = write_table(tmp_path, "product_factors", vectors.items())
    dictionary_path = write_text(
        tmp_path / "names.txt", "1,a\n2,b\n4,opposed\n5,zero\n6,untrained\n"
    )
    queries_path = write_text(
        tmp_path / "items.txt", "a\nopposed\nzero\nuntrained\nA\n"
    )
    neighbours_df = serving.serve_queries(
        spark, factors_path, dictionary_path, queries_path, output
    )
    assert collect_sorted(neighbours_df) == [
        (1, "a", 1, 2, "b", 2.0),
        (1, "a", 2, 3, None, 2.0),
    ]
    skipped_df = spark.read.parquet(f"{output}/skipped")
    assert collect_sorted(skipped_df) == [
        (4, "untrained", 6, "untrained"),
        (5, "A", None, "unknown"),
    ]


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path, output, monkeypatch):
    vectors = list(enumerate(np.random.default_rng(0).normal(size=(60, 3)).tolist()))
    ranking = Ranking(k=3)
    factors_path = write_table(tmp_path, "product_factors", vectors[:55])
    table = serving.neighbour_table(spark, output)
    serving.refresh_neighbours(spark, factors_path, output, ranking=ranking)
    published = collect_sorted(unpack_neighbours(table.read()))

    write_table(tmp_path, "product_factors", vectors[55:])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders, "write_note", lambda *_: 1 / 0)
        serving.refresh_neighbours(spark, factors_path, output, ranking=ranking)
    assert collect_sorted(unpack_neighbours(table.read())) == published

    changes_df = serving.refresh_neighbours(
        spark, factors_path, output, ranking=ranking
    )
    rebuilt = collect_sorted(
        serving.list_catalogue(
            spark, factors_path, f"{tmp_path}/rebuilt", ranking=ranking
        )
    )
    assert collect_sorted(unpack_neighbours(table.read())) == rebuilt
    assert {row[0] for row in collect_sorted(changes_df)} == {
        row[0] for row in set(rebuilt) - set(published)
    }
    assert (
        serving.refresh_neighbours(spark, factors_path, output, ranking=ranking).count()
        == 0
    )
    assert table.versions() == [0, 1]
