"""Corpus-wide substring deduplication using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences include every value modulo a period. Any two copies
of a passage therefore reach a covered word position at a common offset smaller than the period. Short anchors only
need to be hashed at covered positions, because every repeated window still contains a repeated anchor. Only repeated
anchors are extended to full windows (based on Burkhardt and Kärkkäinen, 2003).
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsim.llm.frames import (
    Arrays,
    flat_map_texts,
    deduplicate_by_doc_id,
    sanitise_text,
    make_text_udf,
    with_struct_fields,
)
from itemsim.llm.kernels.arrays import (
    count_per_segment,
    ranges_to_mask,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    flag_duplicates,
    window_hashes,
)
from itemsim.llm.kernels.texts import Words, flatten_to_bytes, remove_spans, split_words
from itemsim.operators.batches import coalesce_batches
from itemsim.operators.groups import skew_join
from itemsim.scratch import spill

# A minimum-size difference cover for each supported period.
COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_OCCURRENCES = "is_repeated BOOLEAN, doc_id BIGINT, head BIGINT, tail INT, start INT"
_OCCURRENCES_PER_LOT = 1_000_000


def remove_duplicate_substrings(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every repeated sequence of `window` words and return (doc_id, text, n_words, n_removed).

    Duplicates are detected on the input, and all occurrences are removed, including those within one document. Words
    are split on ASCII whitespace and compared without normalisation; windows are compared by 96-bit hash. Each word is
    removed with its trailing whitespace, and all other formatting is preserved. Texts shorter than a window are
    unchanged, and nulls become empty strings. Rows are first deduplicated by id; see `deduplicate_by_doc_id`.
    """
    if window < 1:
        raise ValueError("window must be positive")
    period = max(period for period in COVERS if period == 1 or 3 * period <= 2 * window)
    texts = deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("bigint"), "text"))
    flagged_texts = texts.join(_find_exact_duplicates(texts), "doc_id", "left")

    unique_texts = flagged_texts.filter(~F.col("is_first").eqNullSafe(False))
    anchors = _find_repeated_occurrences(
        unique_texts,
        partial(_extract_anchors, period=period, length=window - period + 1),
    )
    windows = _find_repeated_occurrences(
        texts.join(anchors, "doc_id"),
        partial(_extend_anchors, period=period, window=window),
    )

    remove_udf = make_text_udf(
        partial(_remove_windows, window=window),
        "text STRING, n_words BIGINT, n_removed BIGINT",
    )
    result = with_struct_fields(
        flagged_texts.join(windows, "doc_id", "left"),
        remove_udf("text", "starts", F.isnotnull("is_first")),
    )
    return result.select("doc_id", "text", "n_words", "n_removed")


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return (doc_id, is_first) for duplicated texts. All their windows repeat, so only the first copy is searched."""
    digests = spill(
        texts.select(
            "doc_id", F.unhex(F.sha2(sanitise_text("text"), 256)).alias("digest")
        )
    )
    groups = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return skew_join(digests, groups, "digest").selectExpr(
        "doc_id", "doc_id = first_id AS is_first"
    )


def _find_repeated_occurrences(
    rows: DataFrame, extract_occurrences: Callable[[pa.RecordBatch], Arrays]
) -> DataFrame:
    """Return (doc_id, starts) for occurrences with a duplicated hash, without generating pairs of matches."""
    hashed = flat_map_texts(
        rows, extract_occurrences, _OCCURRENCES, _mark_and_salt_local_duplicates
    )
    with_counts = hashed.withColumn(
        "n", F.count("*").over(Window.partitionBy("head", "tail"))
    )
    return (
        with_counts.filter("is_repeated OR n > 1")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"))
    )


def _mark_and_salt_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flag duplicate hashes within each coalesced batch, and salt all but one row per hash by document id.

    This limits skew: however common a passage is, only one row per batch is shuffled under its hash.
    """
    for batch in coalesce_batches(batches, _OCCURRENCES_PER_LOT):
        _, doc_ids, heads, tails, starts = (
            column.to_numpy() for column in batch.columns
        )
        is_repeated, is_representative = flag_duplicates(heads, tails)
        heads = np.where(is_representative, heads, mix64(doc_ids).view(np.int64))
        yield pa.record_batch(
            [is_repeated, doc_ids, heads, tails * is_representative, starts],
            schema=batch.schema,
        )


def _extract_anchors(lot: pa.RecordBatch, period: int, length: int) -> Arrays:
    """Hash the `length`-word sequences at covered positions. Hash collisions only cause unnecessary extensions."""
    words = split_words(flatten_to_bytes(lot["text"]))
    is_covered = np.isin(np.arange(period), COVERS[period])[
        concat_ranges(0, np.diff(words.offsets)) % period
    ]
    return _build_occurrences(
        lot, words, is_covered, length, np.zeros(len(is_covered), np.int32)
    )


def _extend_anchors(lot: pa.RecordBatch, period: int, window: int) -> Arrays:
    """Extend each repeated anchor left and right to every full window that contains it."""
    words = split_words(flatten_to_bytes(lot["text"]))
    anchors, text_starts = _flatten_word_positions(lot["starts"], words)
    is_candidate = ranges_to_mask(
        np.maximum(anchors - period + 1, text_starts), anchors + 1, len(words.hashes)
    )
    return _build_occurrences(
        lot,
        words,
        is_candidate,
        window,
        window_hashes(mix64(words.hashes), window).astype(np.int32),
    )


def _build_occurrences(
    lot: pa.RecordBatch,
    words: Words,
    is_candidate: np.ndarray,
    length: int,
    tails: np.ndarray,
) -> Arrays:
    """Build an occurrence row for each candidate sequence of `length` words that fits within a single text."""
    text_ids = offsets_to_segment_ids(words.offsets)
    positions = np.flatnonzero(is_candidate)
    positions = positions[positions + length <= words.offsets[text_ids[positions] + 1]]
    heads = window_hashes(words.hashes, length)[positions].view(np.int64)
    row_indices = text_ids[positions]
    return (
        np.zeros(len(positions), bool),
        lot["doc_id"].to_numpy()[row_indices],
        heads,
        tails[positions],
        positions - words.offsets[row_indices],
    )


def _remove_windows(
    texts: pa.Array, starts: pa.Array, is_copy: pa.Array, window: int
) -> Arrays:
    flat_bytes = flatten_to_bytes(texts)
    words = split_words(flat_bytes)
    n_words, (positions, _) = np.diff(words.offsets), _flatten_word_positions(
        starts, words
    )
    is_fully_removed = is_copy.to_numpy(zero_copy_only=False) & (n_words >= window)
    is_removed = ranges_to_mask(
        positions, positions + window, len(words.hashes)
    ) | np.repeat(is_fully_removed, n_words)
    text_ends = np.repeat(flat_bytes.offsets[1:] - 1, n_words)
    next_starts = np.minimum(
        np.append(words.starts, len(flat_bytes.units))[1:], text_ends
    )
    return (
        remove_spans(flat_bytes, words.starts[is_removed], next_starts[is_removed]),
        n_words,
        count_per_segment(is_removed, words.offsets),
    )


def _flatten_word_positions(
    starts: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text lists of word positions into batch-wide indices, and return each one's text offset too."""
    text_starts = np.repeat(
        words.offsets[:-1], starts.value_lengths().fill_null(0).to_numpy()
    )
    return text_starts + starts.flatten().to_numpy(), text_starts
