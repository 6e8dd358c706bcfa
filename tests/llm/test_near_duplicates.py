"""Tests for near-duplicate clustering: correctness against all-pairs comparison, and cost on large groups."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from itemsim.llm import buckets, frames, near_duplicates
from itemsim.llm.kernels.alignment import Sequences, is_within_edit_distance
from itemsim.llm.kernels.arrays import sizes_to_offsets
from itemsim.llm.kernels.shingles import compute_order_minhash, shingle_texts
from itemsim.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus,
    edit_distance,
    with_conflicting_columns,
    words,
    split_words,
)
from tests.support import create_df, collect_sorted


def apply_random_edits(tokens, n_edits, seed):
    rng = random.Random(str(seed))
    tokens = list(tokens)
    for _ in range(n_edits):
        pos = rng.randint(0, len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = words(rng.randint(0, 1), rng.random())
    return tokens


def brute_force_clusters(texts):
    tokenized = [split_words(text and text.lower()) for text in texts]
    shingle_counts = [
        Counter(tuple(tokens[pos : pos + 5]) for pos in range(len(tokens) - 4))
        for tokens in tokenized
    ]
    shingles = [
        {hash((shingle, k)) for shingle, n in counts.items() for k in range(n)}
        for counts in shingle_counts
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        is_candidate = (
            cluster_ids[a] != cluster_ids[b]
            and shingles[a]
            and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
        )
        max_length = max(len(tokenized[a]), len(tokenized[b]))
        if (
            tokenized[a] == tokenized[b]
            or is_candidate
            and 5 * edit_distance(tokenized[a], tokenized[b]) <= max_length
        ):
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.fixture
def verified_pairs(monkeypatch):
    """Record the number of candidate pairs whose texts are compared in each pass."""
    pair_counts = []
    original_spill_counting = near_duplicates.spill_counting

    def spill_and_record_count(df):
        df, n = original_spill_counting(df)
        pair_counts.extend([n] if "other_id" in df.columns else [])
        return df, n

    monkeypatch.setattr(near_duplicates, "spill_counting", spill_and_record_count)
    return pair_counts


def test_edit_distance_check_is_exact_at_threshold():
    rng = random.Random(1)
    originals = [words(rng.randint(0, 150), n) for n in range(40)]
    edited = [
        apply_random_edits(tokens[n:] + tokens[:n], rng.randint(0, 50), n)
        for n, tokens in enumerate(originals)
    ]
    distances = np.array([edit_distance(*pair) for pair in zip(originals, edited)])
    sequences = []
    for tokenized in (originals, edited):
        word_hashes = np.array([hash(word) for tokens in tokenized for word in tokens])
        lengths = np.array([len(tokens) for tokens in tokenized])
        sequences.append(
            Sequences(word_hashes, sizes_to_offsets(lengths)[:-1], lengths)
        )
    assert is_within_edit_distance(*sequences, distances).all()
    assert not is_within_edit_distance(*sequences, distances - 1).any()


def test_alignment_exits_early_on_long_reordered_texts():
    class CountingArray(np.ndarray):
        def take(self, indices, **kwargs):
            cell_counts.append(indices.size)
            return np.asarray(self).take(indices, **kwargs)

    cell_counts, n, max_edits = [], 20_000, 4000
    left, right = (
        Sequences(np.roll(np.arange(n), shift), np.array([0]), np.array([n]))
        for shift in (0, n // 2)
    )
    assert not is_within_edit_distance(
        left,
        right._replace(units=right.units.view(CountingArray)),
        np.array([max_edits]),
    )
    assert sum(cell_counts) < 2 * max_edits**2


def test_order_minhash_is_sensitive_to_order_and_repetition():
    blocks = [" ".join(words(200, n)) for n in range(8)]
    texts = [
        " ".join(blocks),
        " ".join([*blocks, "end"]),
        " ".join(blocks[::-1]),
        " ".join(blocks * 3),
    ]
    base, appended, reordered, tripled = compute_order_minhash(
        shingle_texts(pa.array(texts), 5), 200, 4
    )
    assert (base == appended).mean() > 0.95
    assert (base == reordered).mean() < 0.05 and (base == tripled).mean() < 0.05


def test_clusters_match_brute_force_on_variants_chains_and_edge_cases(spark):
    texts = [
        " ".join(apply_random_edits(words(40 + 9 * n, n), k, (n, k)))
        for n in range(25)
        for k in range(n % 9 + 1)
    ]
    chain_tokens = words(120, "chain")
    for step in range(12):
        texts.append(
            " ".join(chain_tokens := apply_random_edits(chain_tokens, 2, step))
        )
    halves = " ".join(words(100, "first")), " ".join(words(100, "second"))
    texts += [
        " ".join(halves),
        " ".join(halves[::-1]),
        "\n".join(halves).upper(),
        "a b c d e",
        "a b c d e f",
        "X",
    ]
    texts += EDGE_CASE_TEXTS * 2
    assert by_id(
        find_duplicate_clusters(make_corpus(spark, texts)), "class_id"
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize("crowd", [8, near_duplicates.CROWD])
def test_no_false_negatives_in_large_group_near_similarity_threshold(
    spark, monkeypatch, verified_pairs, crowd
):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    monkeypatch.setattr(buckets, "_TILE_MEMBERS", 16)
    monkeypatch.setattr(near_duplicates, "QUOTA", 8)
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", -1)
    variants = [apply_random_edits(words(90, "base"), 1 + n % 7, n) for n in range(300)]
    texts = [
        " ".join(tokens)
        for tokens in variants
        + [apply_random_edits(tokens, 2, "again") for tokens in variants[::5]]
    ]
    assert by_id(
        find_duplicate_clusters(make_corpus(spark, texts)), "class_id"
    ) == brute_force_clusters(texts)
    assert sum(verified_pairs) < 15 * len(texts)


@pytest.mark.parametrize("crowd", [32, near_duplicates.CROWD])
def test_shared_passage_and_dense_cluster_need_few_comparisons(
    spark, monkeypatch, verified_pairs, crowd
):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    shared_passage_texts = [
        " ".join(words(70, "passage") + words(25, n)) for n in range(1500)
    ]
    dense_cluster_texts = [
        " ".join(words(200, "tight") + words(2, n)) for n in range(1500)
    ]
    cluster_ids = by_id(
        find_duplicate_clusters(
            make_corpus(
                spark,
                [
                    *shared_passage_texts,
                    *dense_cluster_texts,
                    f"{shared_passage_texts[7]} more",
                ],
            )
        ),
        "class_id",
    )
    assert cluster_ids == [*range(1500), *[1500] * 1500, 7]
    assert sum(verified_pairs) < 5 * len(cluster_ids)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    long_text = " ".join(words(20_000, "long"))
    rows = [
        (5, f"{long_text} end"),
        (9, long_text),
        (2, "a"),
        (2, "a"),
        (3, None),
        (4, ""),
        (None, "b"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id BIGINT, text STRING"), "class_id", "keys"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[:2] for row in collect_sorted(deduplicated)] == [
        (2, "a"),
        (3, None),
        (5, f"{long_text} end"),
    ]
    assert collect_sorted(drop_near_duplicates(docs.limit(0))) == []
