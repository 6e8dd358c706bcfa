"""Tests for substring deduplication, checked against brute-force counting of every sliding window."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from itemsim.llm import queries, substrings
from itemsim.llm.substrings import COVERS, remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    run_duckdb_query,
    with_conflicting_columns,
    words,
    split_words,
)
from tests.support import create_df, collect_sorted


def brute_force_deduplicate(texts, window):
    tokenized = [split_words(text) for text in texts]
    ngrams = [
        [tuple(tokens[pos : pos + window]) for pos in range(len(tokens) - window + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for doc_id, (tokens, doc_ngrams) in enumerate(zip(tokenized, ngrams)):
        removed_positions = {
            pos + offset
            for pos, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, [
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        ], len(tokens), len(removed_positions)


def collect_word_rows(df):
    return [
        (doc_id, split_words(text), *counts)
        for doc_id, text, *counts in collect_sorted(df)
    ]


@pytest.mark.parametrize("period", COVERS)
def test_difference_covers_generate_every_residue(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(
        range(period)
    )


def test_removes_only_full_window_duplicates_at_every_offset_pair(spark):
    texts = [
        " ".join(words(offset, (a, b, n, side)) + words(n, (a, b, n)) + [side])
        for a in range(21)
        for b in range(21)
        for n in (34, 35)
        for side, offset in (("left", a), ("right", b))
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:5]]
    assert collect_word_rows(
        remove_duplicate_substrings(make_corpus(spark, texts).repartition(5))
    ) == list(brute_force_deduplicate(texts, 35))


@pytest.mark.parametrize("window", [1, 12, 50])
def test_handles_overlapping_repeats_and_duplicate_documents(
    spark, monkeypatch, window
):
    monkeypatch.setattr(substrings, "_OCCURRENCES_PER_LOT", 50)
    rng = random.Random(window)
    shared_words = words(150, "shared")
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 80))) for _ in range(40)]
    texts += [
        " ".join(
            [*words(5, n), *shared_words[rng.randint(0, 70) : rng.randint(70, 150)]]
        )
        for n in range(6)
    ]
    texts += [texts[-1], texts[3]] * 20
    assert collect_word_rows(
        remove_duplicate_substrings(make_corpus(spark, texts).repartition(3), window)
    ) == list(brute_force_deduplicate(texts, window))


def test_handles_whitespace_duplicate_or_null_ids_and_extra_columns(spark):
    rows = [
        (1, " one\ta b c\ntwo\n\nthree "),
        (2, "\na b  c"),
        (3, "p q r"),
        (3, "p q r"),
        (3, None),
        (None, "p q r"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id INT, text STRING"), "n_words", "is_first"
    )
    assert collect_sorted(remove_duplicate_substrings(docs, 3)) == [
        (1, " one\ttwo\n\nthree ", 6, 3),
        (2, "\n", 3, 3),
        (3, "p q r", 3, 0),
    ]
    assert collect_sorted(remove_duplicate_substrings(docs.limit(0))) == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert collect_sorted(
        queries.substring_dedup(spark, str(data_dir))
    ) == run_duckdb_query(queries.SUBSTRING_DEDUP_SQL, data_dir)


def test_partial_hash_collisions_are_not_marked_as_duplicates():
    columns = {
        "is_repeated": [False] * 4,
        "doc_id": [1, 2, 3, 4],
        "head": [7, 7, 8, 8],
        "tail": [1, 2, 3, 3],
    }
    (marked_batch,) = substrings._mark_and_salt_local_duplicates(
        iter([pa.record_batch(columns | {"start": [0] * 4})])
    )
    assert marked_batch["is_repeated"].to_pylist() == [False, False, True, True]
