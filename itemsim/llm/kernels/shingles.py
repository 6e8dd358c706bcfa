"""Occurrence-labelled word shingles, Order MinHash sketches, and pairwise text similarity checks."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from itemsim.llm.kernels.alignment import Sequences, is_within_edit_distance
from itemsim.llm.kernels.arrays import (
    flag_run_starts,
    combine_hashes,
    count_per_segment,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    flag_duplicates,
    window_hashes,
)
from itemsim.llm.kernels.texts import flatten_to_bytes, split_words

# Prevents floating-point error from rejecting a similarity that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6


class ShingledTexts(NamedTuple):
    """The lower-cased words of a batch of texts, and their shingle hashes in text order, delimited by `offsets`."""

    words: Sequences
    hashes: np.ndarray
    offsets: np.ndarray


def shingle_texts(texts: pa.Array, width: int) -> ShingledTexts:
    """Hash every shingle of `width` words, labelling repeats by occurrence index so each is unique within its text."""
    words = split_words(flatten_to_bytes(pc.utf8_lower(texts)))
    starts = words.offsets[:-1]
    n_words = np.diff(words.offsets)
    sizes = np.maximum(n_words - width + 1, 0)
    hashes = window_hashes(words.hashes, width)[concat_ranges(starts, sizes)]
    offsets = sizes_to_offsets(sizes)

    keys = combine_hashes(hashes, offsets_to_segment_ids(offsets))
    dup_idx = np.flatnonzero(flag_duplicates(keys)[0])
    dup_idx = dup_idx[np.argsort(keys[dup_idx], kind="stable")]
    occurrence = concat_ranges(
        0, np.diff(np.flatnonzero(flag_run_starts(keys[dup_idx])), append=len(dup_idx))
    )
    hashes[dup_idx] = np.where(
        occurrence > 0, combine_hashes(hashes[dup_idx], occurrence), hashes[dup_idx]
    )
    return ShingledTexts(Sequences(words.hashes, starts, n_words), hashes, offsets)


def compute_order_minhash(
    texts: ShingledTexts, n_keys: int, shingles_per_key: int
) -> np.ndarray:
    """Compute `n_keys` keys per text, each hashing the smallest shingles under one permutation, taken in text order."""
    permutations = mix64(np.arange(n_keys)) | 1
    selected = np.zeros((len(texts.offsets) - 1, n_keys, shingles_per_key), np.uint64)
    for text_id, (start, end) in enumerate(pairwise(texts.offsets.tolist())):
        hashes = texts.hashes[start:end]
        if len(hashes) <= shingles_per_key:
            selected[text_id, :, : len(hashes)] = hashes
            continue
        step = max((1 << 17) // len(hashes), 1)
        for i in range(0, n_keys, step):
            min_idx = np.argpartition(
                permutations[i : i + step, None] * hashes, shingles_per_key
            )[:, :shingles_per_key]
            selected[text_id, i : i + step] = hashes[np.sort(min_idx)]
    keys = np.broadcast_to(permutations, selected.shape[:2])
    for position in range(shingles_per_key):
        keys = combine_hashes(keys, selected[:, :, position])
    return keys


def are_similar(
    first: ShingledTexts, second: ShingledTexts, threshold: float
) -> np.ndarray:
    """Flag the text pairs whose shingle Jaccard similarity and word-level edit similarity both meet the threshold."""
    keys = np.concatenate(
        [
            combine_hashes(side.hashes, offsets_to_segment_ids(side.offsets))
            for side in (first, second)
        ]
    )
    n_intersection = count_per_segment(flag_duplicates(keys)[0], first.offsets)
    n_union = np.diff(first.offsets) + np.diff(second.offsets) - n_intersection
    is_similar = (n_intersection > 0) & (
        n_intersection >= threshold * n_union - ROUNDING_TOLERANCE
    )
    left = first.words.take(is_similar)
    right = second.words.take(is_similar)
    max_edits = (
        (1 - threshold) * np.maximum(left.lengths, right.lengths) + ROUNDING_TOLERANCE
    ).astype(np.int64)
    is_similar[np.flatnonzero(is_similar)] = is_within_edit_distance(
        left, right, max_edits
    )
    return is_similar
