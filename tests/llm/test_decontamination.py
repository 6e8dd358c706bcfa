"""Tests for benchmark decontamination, checked against brute-force alignment of every passage with every text."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from itemsim import scratch
from itemsim.llm.decontamination import MatchSettings, drop_contaminated, with_leaks
from itemsim.llm.kernels import qgrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus,
    edit_distance,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, collect_sorted


@pytest.mark.parametrize(
    "length, error_rate, q, alphabet", [(40, 0.1, 4, "abcd"), (90, 0.2, 3, "abcdefgh")]
)
def test_qgram_filter_has_no_false_negatives(
    monkeypatch, length, error_rate, q, alphabet
):
    monkeypatch.setattr(qgrams, "_HITS_PER_STRETCH", 64)
    rng = random.Random(length)
    max_edits = int(length * error_rate)
    items = ["".join(rng.choices(alphabet, k=length)) for _ in range(3)]
    texts = []
    for _ in range(80):
        mutated = list(rng.choice(items))
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        for _ in range(max_edits + rng.randint(-2, 3)):
            pos = rng.randrange(len(mutated))
            mutated[pos : pos + n_deleted] = rng.choices(alphabet, k=n_inserted)
        texts.append("".join(rng.choices(alphabet, k=rng.randint(0, 20)) + mutated))
    distances = [
        (t, i, edit_distance(item, text, True))
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    expected = [list(row) for row in distances if row[2] <= max_edits]
    assert 20 < len(expected) < 80
    assert (
        qgrams.PassageIndex(pa.array(items), length, 20, error_rate, q)
        .search(pa.array(texts))
        .tolist()
        == expected
    )


def min_passage_edit_distance(item, text, length=100):
    """Return the minimum edit distance from any passage of `item` to a substring of `text`, using vectorized full DP."""
    passages = np.lib.stride_tricks.sliding_window_view(
        np.array(list(item)), min(length, len(item))
    )
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros((len(passages), len(offsets)), int)
    for column in passages.T:
        next_costs = costs + 1
        next_costs[:, 1:] = np.minimum(
            next_costs[:, 1:], costs[:, :-1] + (column[:, None] != chars)
        )
        costs = np.minimum.accumulate(next_costs - offsets, axis=1) + offsets
    return int(costs.min())


@pytest.mark.parametrize(
    "n_edits, hits_per_stretch", [(3, 1 << 19), (8, 64), (10, 1 << 19), (11, 1 << 19)]
)
def test_edited_excerpts_are_found_at_every_offset(
    monkeypatch, n_edits, hits_per_stretch
):
    monkeypatch.setattr(qgrams, "_HITS_PER_STRETCH", hits_per_stretch)
    # The benchmark items and their corrupted excerpts are synthetic.
    rng = random.Random(n_edits)
    items = ["tiny", *["".join(words(50, n))[:170] for n in range(2)]]
    texts = []
    for offset in range(71):
        excerpt = list(items[1 + offset % 2][offset : offset + 100])
        for pos in rng.sample(range(100), n_edits):
            excerpt[pos] = rng.choice(["", "x", excerpt[pos] + "x"])
        texts.append(
            "".join(
                [*words(offset % 4, -offset), *excerpt, *words(offset % 3, offset + 2)]
            )
        )
    distances = [
        [t, i, min_passage_edit_distance(items[i], text)]
        for t, text in enumerate(texts)
        for i in (1, 2)
    ]
    expected = [row for row in distances if row[2] <= 10]
    assert (
        len(expected) == len(texts) if n_edits <= 10 else 0 < len(expected) < len(texts)
    )
    assert (
        qgrams.PassageIndex(pa.array(items), 100, 20, 0.1, 8)
        .search(pa.array(texts))
        .tolist()
        == expected
    )


def test_flags_13_gram_overlap_but_not_12_gram_overlap(spark):
    item = [f"w{n}" for n in range(60)]
    benchmark = create_df(spark, [(1, " ".join(item))], "item_id BIGINT, text STRING")
    ngrams = [
        ", ".join(item[start : start + n]).upper()
        for n in (13, 12)
        for start in range(48)
    ]
    texts = [
        *[f"{make_text(20, 1)} {ngram} {make_text(20, 2)}" for ngram in ngrams],
        " ".join(item[:7]),
        " ".join(item[7:14]),
    ]
    leaks = by_id(with_leaks(make_corpus(spark, texts).coalesce(1), benchmark), "leaks")
    assert leaks == [[{"item_id": 1, "edits": 0}]] * 48 + [[]] * 50


@pytest.mark.parametrize("block_chars", [1_000_000, 300])
def test_detects_leaks_despite_case_changes_edits_and_truncation(spark, block_chars):
    item = make_text(30, "item")
    short_item = make_text(6, "short")
    long_item = make_text(5000, "long")
    items = [
        (1, item),
        (1, item),
        (2, short_item),
        (None, long_item),
        (4, None),
        (5, ""),
        (6, "ab ab"),
    ]
    benchmark = with_conflicting_columns(
        create_df(spark, items, "item_id BIGINT, text STRING")
    )
    texts = [
        f"{make_text(20_000, 0)} {item}",
        item.upper().replace(" ", " ##\n"),
        "".join(
            "x" if pos % 25 == 24 and char.isalpha() else char
            for pos, char in enumerate(item)
        ),
        f"{short_item} {item}",
        long_item[20_000:20_130],
        short_item[:20],
        short_item[20:],
        make_text(300, 1),
        *EDGE_CASE_TEXTS,
    ]
    leaks = by_id(
        with_leaks(
            make_corpus(spark, texts).coalesce(1),
            benchmark,
            MatchSettings(block_chars=block_chars),
        ),
        "leaks",
    )
    assert [[leak["item_id"] for leak in doc_leaks] for doc_leaks in leaks] == [
        [1],
        [1],
        [1],
        [1, 2],
        [None],
        *[[]] * 11,
    ]
    assert leaks[1][0]["edits"] == 0 < leaks[2][0]["edits"]


@pytest.mark.parametrize("store", ["file", "viewfs"])
def test_indexes_blocks_on_executors_and_scans_corpus_once(
    spark, monkeypatch, tmp_path, store
):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.blocks.link./shared", tmp_path.as_uri()
    )
    root = (
        "viewfs://blocks/shared" if store == "viewfs" else str(tmp_path / "with space")
    )
    items = [make_text(30, n) for n in range(30)]
    rows_read = spark.sparkContext.accumulator(0)
    benchmark = create_df(spark, enumerate(items), "item_id BIGINT, text STRING")
    counting_udf = F.udf(lambda text: rows_read.add(1) or text).asNondeterministic()
    docs = (
        make_corpus(spark, [*items, " ".join(items), "clean"])
        .coalesce(1)
        .withColumn("text", counting_udf("text"))
    )
    original_init = qgrams.PassageIndex.__init__

    def init_on_executor_only(*args):
        if TaskContext.get() is None:
            raise AssertionError("indexed outside a task")
        original_init(*args)

    monkeypatch.setattr(scratch, "checkpoint_root", lambda _: root)
    monkeypatch.setattr(qgrams.PassageIndex, "__init__", init_on_executor_only)
    leaks = by_id(with_leaks(docs, benchmark, MatchSettings(block_chars=400)), "leaks")
    assert [[leak["item_id"] for leak in doc_leaks] for doc_leaks in leaks] == [
        *[[n] for n in range(30)],
        list(range(30)),
        [],
    ]
    assert rows_read.value == 32


def test_drop_contaminated_preserves_clean_rows(spark):
    item = make_text(30, "item")
    benchmark = create_df(spark, [(1, item)], "item_id BIGINT, text STRING")
    rows = [(1, item), (1, item), (None, item), (None, "clean"), (2, None), (2, None)]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id BIGINT, text STRING"), "leaks"
    )
    assert collect_sorted(drop_contaminated(docs, benchmark)) == [
        row for row in collect_sorted(docs) if row[1] != item
    ]
    assert collect_sorted(
        drop_contaminated(docs, benchmark.limit(0))
    ) == collect_sorted(docs)
    assert collect_sorted(drop_contaminated(docs.limit(0), benchmark)) == []
    assert with_leaks(docs, benchmark).filter("size(leaks) = 1").count() == 3
