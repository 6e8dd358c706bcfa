"""Language identification by cross-parsing entropy.

A text is greedily parsed into the longest phrases that occur in each language's reference sample. The phrase count
times the log of the sample length estimates the text's cross entropy, and the language with the lowest is predicted.
Only letters are considered, after lowercasing.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.llm.frames import (
    Arrays,
    is_sampled,
    sanitise_text,
    make_text_udf,
    with_struct_fields,
)
from itemsim.llm.kernels.arrays import sizes_to_offsets
from itemsim.llm.kernels.automata import (
    encode_utf8,
    count_phrases,
    build_suffix_automaton,
)
from itemsim.llm.kernels.texts import (
    CHUNK_BYTES,
    FlatTexts,
    byte_sizes,
    normalise_texts,
    chunk_slices,
)
from itemsim.operators.groups import top_n_per_group

UNDETERMINED = "und"
SNIPPET_CHARS = 200
MAX_LANGUAGES = 200

_PARSE_CHUNK_BYTES = 4 << 20


class LanguageModel(NamedTuple):
    """The suffix automaton and byte size of each language's reference sample, sorted by language name."""

    names: list[str]
    automata: list[np.ndarray]
    sizes: list[int]


def fit_languages(docs: DataFrame, sample_size: int = 250) -> LanguageModel:
    """Fit a model on documents that have a `lang` and at least one letter. The model is empty if there are none.

    For each language, hash-sample `sample_size` texts, then as many distinct snippets of `SNIPPET_CHARS` characters
    from them. This caps each automaton at about 1.5 MB by default. Raises ValueError if there are more than
    `MAX_LANGUAGES` languages.
    """
    texts = docs.select(
        "doc_id", F.col("lang").cast("string"), sanitise_text("text").alias("text")
    )
    lang_counts = (
        texts.filter(F.isnotnull("lang"))
        .groupBy("lang")
        .count()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    n_texts = F.create_map(
        *[F.lit(value) for row in lang_counts for value in row]
    ).cast("map<string, bigint>")
    labelled = texts.filter(
        is_sampled("doc_id", n_texts[F.col("lang")], sample_size)
        & F.col("text").rlike(r"\p{L}")
    )
    sampled_texts = top_n_per_group(
        labelled, ["lang"], [F.xxhash64("doc_id", "text")], sample_size
    )
    snippet = F.explode(
        F.regexp_extract_all(
            "text", F.lit(rf"(?s)\p{{L}}.{{0,{SNIPPET_CHARS - 1}}}"), 0
        )
    )
    snippets = sampled_texts.select("lang", snippet.alias("piece")).distinct()
    sample = top_n_per_group(snippets, ["lang"], [F.xxhash64("piece")], sample_size)
    automata_df = sample.groupBy("lang").applyInArrow(
        _build_language_automaton, "lang STRING, size INT, edges BINARY"
    )
    rows = sorted(automata_df.filter("size > 0").collect())
    automata = [np.frombuffer(row.edges, np.int32).reshape(-1, 3) for row in rows]
    return LanguageModel(
        [row.lang for row in rows], automata, [row.size for row in rows]
    )


def with_language(
    docs: DataFrame, model: LanguageModel, pooled: Sequence[str] = ()
) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, using only each row's text. Ties go to the first language by name.

    A language's score is its softmax probability over the normalised phrase counts, times the fraction of bytes after
    the first that continue a phrase. It is low both for ambiguous texts and for texts that match no sample. `score`
    sums the scores of the predicted language and any `pooled` languages. Null texts and texts without letters get
    `und` and 0, as do all texts if the model is empty.
    """
    is_pooled = np.array([name in pooled for name in model.names], bool)
    pooling_mask = np.eye(len(model.names), dtype=bool) | is_pooled

    def predict_language(texts: pa.Array) -> Arrays:
        if not model.names:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        letters = _extract_letter_bytes(texts)
        n_bytes = np.diff(letters.offsets)
        n_phrases = count_phrases(letters, model.automata)
        costs = n_phrases * np.log(model.sizes) / np.log(max(model.sizes))
        # A sample that shares no byte bigram with the text must not get the lowest cost just because it is small.
        costs = np.where(n_phrases < n_bytes[:, None], costs, n_bytes[:, None])
        best = costs.argmin(axis=1)
        odds = np.exp(costs.min(axis=1, keepdims=True) - costs)
        match_ratios = (n_bytes[:, None] - n_phrases) / np.maximum(
            n_bytes[:, None] - 1, 1
        )
        scores = (odds * match_ratios * pooling_mask[best]).sum(axis=1) / odds.sum(
            axis=1
        )
        return (
            pa.array([*model.names, UNDETERMINED]).take(
                np.where(n_bytes, best, len(model.names))
            ),
            scores,
        )

    return with_struct_fields(
        docs,
        make_text_udf(
            predict_language, "lang_pred STRING, score DOUBLE", _PARSE_CHUNK_BYTES
        )("text"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.6,
) -> DataFrame:
    """Return the documents in one of `languages`, unchanged. Defaults to all languages in the model.

    `min_score` applies to the combined score of `languages`, so ambiguity between two of them doesn't drop a text.
    """
    languages = model.names if languages is None else languages
    predictions = with_language(
        docs.select("text", F.struct("*").alias("row")), model, pooled=languages
    )
    return predictions.filter(
        F.col("lang_pred").isin(languages) & (F.col("score") >= min_score)
    ).select("row.*")


def _extract_letter_bytes(texts: pa.Array) -> FlatTexts:
    """Return the letter bytes to parse. Normalisation is memory-intensive, so it uses smaller chunks than parsing."""
    chunks = [
        encode_utf8(normalise_texts(texts[rows], str.isalpha))
        for rows in chunk_slices(byte_sizes(texts), CHUNK_BYTES)
    ]
    sizes = np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
    return FlatTexts(
        np.concatenate([chunk.units for chunk in chunks]), sizes_to_offsets(sizes)
    )


def _build_language_automaton(sample: pa.Table) -> pa.Table:
    reference = _extract_letter_bytes(
        sample.sort_by("rank")["piece"].combine_chunks()
    ).units.tobytes()
    size = pa.array([len(reference)], pa.int32())
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "size": size,
            "edges": [build_suffix_automaton(reference).tobytes()],
        }
    )
