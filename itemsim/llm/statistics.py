"""Document statistics and size-limited training samples for the quality models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.llm.frames import Arrays, is_sampled, make_text_udf, with_struct_fields
from itemsim.llm.kernels.arrays import (
    combine_hashes,
    count_per_segment,
    ranges_to_mask,
    offsets_to_segment_ids,
    flag_duplicates,
    span_hashes,
    window_hashes,
)
from itemsim.llm.kernels.texts import (
    NEWLINE,
    FlatTexts,
    Words,
    flatten_to_bytes,
    flatten_to_code_points,
    split_words,
    map_code_points,
)
from itemsim.scratch import materialise_with_count

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MAX_EXAMPLES = 20_000

COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "word_chars",
    "n_symbols",
    "n_upper",
    "n_other_letters",
    "n_digits",
    "n_stops",
)
# Model features as (numerator, denominator) pairs of counts. A zero denominator is replaced with 1.
FEATURES = {
    "length": ("n_words", "1"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "letter_share": ("n_upper + n_other_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
}

_BLANK, _SYMBOL, _UPPER, _LETTER, _DIGIT, _STOP, _OTHER = range(7)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `COUNTS` columns for each text, all 0 if it is null or empty. Words are split on ASCII whitespace.

    `n_repeat_words` counts the words in any `REPEAT_WINDOW`-word window that repeats within the text, including its
    first occurrence. `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `word_chars` counts the code points in all words, and the remaining columns count specific character classes.
    """
    return with_struct_fields(
        docs,
        make_text_udf(_compute_counts, ", ".join(f"{name} BIGINT" for name in COUNTS))(
            "text"
        ),
    )


def feature(name: str) -> Column:
    """Return the named entry of `FEATURES` as an expression over the columns added by `with_statistics`."""
    return F.expr("({}) / greatest({}, 1)".format(*FEATURES[name]))


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for at most `max_examples` documents, sampled by hash from `labels` (doc_id, quality).

    Labels other than 0 and 1, and labels with no matching document, are dropped. Duplicate rows count once.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("double")
    )
    matched_labels, n_matched = materialise_with_count(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    candidates = matched_labels.filter(
        is_sampled("doc_id", n_matched, max_examples)
    ).distinct()
    sampled_labels = candidates.orderBy(F.xxhash64("doc_id"), "quality").limit(
        max_examples
    )
    doc_stats = with_statistics(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    examples = doc_stats.select(
        "doc_id", "quality", *[feature(name).alias(name) for name in FEATURES]
    ).distinct()
    table = examples.orderBy(*examples.columns).limit(max_examples).toArrow()
    return (
        np.column_stack([table[name].to_numpy() for name in FEATURES]),
        table["quality"].to_numpy(),
    )


def _compute_counts(texts: pa.Array) -> Arrays:
    flat_bytes = flatten_to_bytes(texts)
    code_points = flatten_to_code_points(texts)
    words = split_words(flat_bytes)
    char_classes = map_code_points(code_points.units, _classify_character, np.uint8)
    n_whitespace, *class_counts = (
        np.add.reduceat(
            char_classes == char_class, code_points.offsets[:-1], dtype=np.int64
        )
        for char_class in range(_OTHER)
    )
    return (
        *_word_counts(words),
        *_line_counts(flat_bytes, words),
        np.diff(code_points.offsets) - n_whitespace,
        *class_counts,
    )


def _word_counts(words: Words) -> Arrays:
    text_ids = offsets_to_segment_ids(words.offsets)
    word_keys = combine_hashes(words.hashes, text_ids)
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + REPEAT_WINDOW <= words.offsets[text_ids + 1]
    )
    starts = starts[flag_duplicates(window_hashes(word_keys, REPEAT_WINDOW)[starts])[0]]
    masks = flag_duplicates(word_keys)[1], ranges_to_mask(
        starts, starts + REPEAT_WINDOW, len(text_ids)
    )
    return np.diff(words.offsets), *[
        count_per_segment(mask, words.offsets) for mask in masks
    ]


def _line_counts(texts: FlatTexts, words: Words) -> Arrays:
    boundaries = np.append(0, np.flatnonzero(texts.units == NEWLINE) + 1)
    has_word = np.diff(np.searchsorted(words.starts, boundaries)) > 0
    starts = boundaries[:-1][has_word]
    ends = boundaries[1:][has_word]
    offsets = np.searchsorted(starts, texts.offsets)
    is_first = flag_duplicates(
        combine_hashes(
            span_hashes(texts.units, starts, ends), offsets_to_segment_ids(offsets)
        )
    )[1]
    return np.diff(offsets), count_per_segment(~is_first, offsets)


def _classify_character(character: str) -> int:
    checks = {
        _BLANK: character in " \t\n\v\f\r",
        _SYMBOL: character in SYMBOLS,
        _UPPER: character.isupper(),
        _LETTER: character.isalpha(),
        _DIGIT: character.isdigit(),
        _STOP: character in ".!?",
    }
    return next(
        (char_class for char_class, matches in checks.items() if matches), _OTHER
    )
