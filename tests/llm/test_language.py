"""Tests for language identification, with cross-parsing checked against naive substring search."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from itemsim.llm import queries
from itemsim.llm.kernels.automata import (
    SEGMENT_BYTES,
    count_phrases,
    build_suffix_automaton,
)
from itemsim.llm.kernels.texts import flatten_to_bytes
from itemsim.llm.language import fit_languages, filter_by_language, with_language
from itemsim.llm.tables import load
from tests.llm.support import by_id, make_corpus, make_text, with_conflicting_columns
from tests.support import create_df, collect_sorted

# Syllables of each synthetic language.
LANGUAGES = {
    "aa": ("ka", "lo", "mi", "ne", "su"),
    "bb": ("ka", "ol", "im", "ne", "us"),
    "cc": "山川のは",
}


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    n_phrases, phrase = 0, b""
    for pos, byte in enumerate(text):
        phrase += bytes([byte])
        if pos % SEGMENT_BYTES == 0 or phrase not in reference:
            n_phrases, phrase = n_phrases + 1, bytes([byte])
    return n_phrases


def test_phrase_counts_match_greedy_longest_match_parsing():
    rng = random.Random(0)
    references = [b"a", b"abab" * 50, "".join(rng.choices("abcé", k=600)).encode()]
    texts = [
        "".join(rng.choices("aabbcéz", k=n)) for n in (0, 1, 5, 254, 255, 256, 700)
    ] + ["ab" * 400]
    actual = count_phrases(
        flatten_to_bytes(pa.array(texts)),
        [build_suffix_automaton(reference) for reference in references],
    )
    assert actual.tolist() == [
        [
            count_greedy_phrases(f"{text}\n".encode(), reference)
            for reference in references
        ]
        for text in texts
    ]


def test_language_id_handles_edge_cases_and_ties(spark):
    rows = [
        (n, make_text(60, n, syllables), name)
        for name, syllables in LANGUAGES.items()
        for n in range(20)
    ]
    rows += [(n, text, "dd") for n, text, name in rows if name == "cc"]
    rows += [rows[0], (90, None, "ee"), (91, "123", "ff"), (None, "kalo", None)]
    labelled = with_conflicting_columns(
        create_df(spark, rows, "doc_id BIGINT, text STRING, lang STRING"), "piece"
    )
    model = fit_languages(labelled)
    assert model.names == ["aa", "bb", "cc", "dd"]
    assert all(
        map(
            np.array_equal,
            model.automata,
            fit_languages(labelled.repartition(3)).automata,
        )
    )

    texts = [
        make_text(n, "new", syllables).upper()
        for n, syllables in zip((30_000, 12, 12), LANGUAGES.values())
    ]
    texts += ["привет мир", None, "", "12 ?! \U0001f600"]
    docs = with_conflicting_columns(make_corpus(spark, texts), "score", "lang_pred")
    predictions = with_language(docs, model)
    assert by_id(predictions, "lang_pred") == [
        "aa",
        "bb",
        "cc",
        "aa",
        "und",
        "und",
        "und",
    ]
    scores = by_id(predictions, "score")
    assert min(scores[:2]) > 0.7 and 0.3 < scores[2] <= 0.5 and scores[3:] == [0] * 4
    # The third text ties between two languages, so it passes the filter only if both are allowed.
    assert collect_sorted(filter_by_language(docs.union(docs), model)) == sorted(
        collect_sorted(docs)[:3] * 2
    )
    assert (
        collect_sorted(filter_by_language(docs, model, ["aa", "bb", "cc"]))
        == collect_sorted(docs)[:2]
    )
    assert (
        collect_sorted(filter_by_language(docs, model, ["bb"]))
        == collect_sorted(docs)[1:2]
    )
    assert collect_sorted(with_language(docs.limit(0), model)) == []
    assert set(
        by_id(with_language(docs, fit_languages(labelled.limit(0))), "lang_pred")
    ) == {"und"}


def test_keeps_short_texts_in_allowed_languages(spark):
    rows = [
        (n, make_text(60, n, LANGUAGES[name]), name)
        for name in ("aa", "bb")
        for n in range(20)
    ]
    model = fit_languages(
        create_df(spark, rows, "doc_id BIGINT, text STRING, lang STRING")
    )
    docs = make_corpus(spark, ["A.", "Ka.", "Kane!", "Q.", "Да.", "xyz"])
    assert by_id(filter_by_language(docs, model), "text") == ["A.", "Ka.", "Kane!"]
    assert by_id(with_language(docs, model, pooled=model.names), "score") == [
        1,
        1,
        1,
        0,
        0,
        0,
    ]


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = (
        queries.language_id(spark, data_dir)
        .filter("held_out")
        .join(load(spark, data_dir, "documents"), "doc_id")
    )
    assert (
        predictions.select(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.97
    )
