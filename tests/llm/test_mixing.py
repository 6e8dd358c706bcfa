"""Tests for source mixing: target sizes, shard quotas (against sequential block allocation) and the resulting mix."""

import random
from collections import Counter

import pytest

from itemsim.llm.apportionment import compute_shard_quotas, with_target_sizes
from itemsim.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    build_mixed_texts,
)
from tests.llm.support import with_conflicting_columns, words, split_words
from tests.support import assert_close, get_executed_plan, create_df, collect_sorted

SETTINGS = MixSettings(block_words=8, shard_blocks=100)
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["big"] * 200 + ["Tiny"] * 3 + ["é"] * 60 + [None] * 40
    rows = [
        (n, "\n".join(words(n % 50 + 1, n)), source) for n, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        (None, "no id", "big"),
        (900, None, "void"),
        (901, " ", "void"),
        (902, "w " * 3000, "big"),
    ]
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id BIGINT, text STRING, source STRING"),
        "weight",
        "target",
        "shard",
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    rows = [
        (1, 10, 5.0),
        (2, 100, 2.0),
        (3, 500, 1.0),
        (4, 300, 3.0),
        (5, 0, 9.0),
        (6, 90, 0.0),
    ]
    sources = create_df(spark, rows, "source_no INT, source_size BIGINT, weight DOUBLE")
    for share, targets in (
        (1.0, [30, 300, 167.5, 502.5, 0, 0]),
        (5.0, [30, 300, 1500, 900, 0, 0]),
    ):
        assert_close(
            collect_sorted(
                with_target_sizes(sources, share, 3).select("source_no", "target")
            ),
            enumerate(targets, 1),
        )


@pytest.mark.parametrize("shard_blocks", [37, 3])
def test_quotas_match_highest_quotient_allocation(spark, shard_blocks):
    rng = random.Random(0)
    targets = [
        5000.0,
        30.0,
        30.0,
        10.0,
        0.0,
        0.01,
        *[rng.uniform(1, 40) for _ in range(30)],
    ]
    allocated, expected = Counter(), Counter()
    for block_index in range(1000):
        selected_source = max(
            range(len(targets)),
            key=lambda source: targets[source] / (2 * allocated[source] + 1),
        )
        allocated[selected_source] += 1
        expected[selected_source, block_index // shard_blocks] += 1
    sources = create_df(spark, enumerate(targets), "source_no INT, target DOUBLE")
    quotas = collect_sorted(compute_shard_quotas(sources, 1000, shard_blocks))
    assert {
        (source, shard): end - start for source, shard, start, end in quotas
    } == expected


def test_mix_meets_targets_with_balanced_shards(docs):
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    assert dict(weights.collect()) == {"Tiny": 5, "big": 2, "void": 1, "é": 5, None: 2}
    mix = mix_sources(docs, weights, SETTINGS)
    usage = mix.usage().collect()
    words_by_source = Counter()
    for row in usage:
        words_by_source[row.source] += row.taken
    assert len(usage) == 306 and all(row.taken <= 3 * row.size for row in usage)
    assert all(
        abs(words_by_source[row.source] - row.target) <= SETTINGS.block_words
        for row in usage
    )

    texts = dict(docs.select("doc_id", "text").collect())
    words_by_shard = Counter()
    words_by_doc = Counter()
    mixed = build_mixed_texts(docs, mix)
    for row in mixed.collect():
        assert (
            split_words(row.text)
            == split_words(texts[row.doc_id])[
                row.first_word : row.first_word + row.n_words
            ]
        )
        words_by_shard[row.shard] += row.n_words
        words_by_doc[row.doc_id] += row.n_words
    assert words_by_doc == {row.doc_id: row.taken for row in usage if row.taken}
    assert all(
        800 - 3 * 8 < words_by_shard[shard] <= 800
        for shard in range(max(words_by_shard))
    )
    assert "Python" not in get_executed_plan(mixed)


def test_ignores_non_finite_weights(spark, docs):
    weights = create_df(
        spark,
        [("big", 1.0), ("big", float("nan")), ("é", float("inf"))],
        WEIGHTS_SCHEMA,
    )
    sampled = mix_sources(docs, weights, SETTINGS).usage().filter("taken > 0")
    assert collect_sorted(sampled.select("source").distinct()) == [("big",)]


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs):
    weights = create_df(
        spark, [("big", 1.0), ("big", None), ("é", -1.0)], WEIGHTS_SCHEMA
    )

    def collect_segments(df, seed):
        return collect_sorted(
            mix_sources(df, weights, MixSettings(share=0.3, seed=seed)).segments
        )

    assert (
        collect_segments(docs, 1)
        == collect_segments(docs.repartition(7), 1)
        != collect_segments(docs, 2)
    )
    assert collect_segments(docs.limit(0), 1) == []
