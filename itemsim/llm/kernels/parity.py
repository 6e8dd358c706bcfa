"""Bitmap filter that prunes most dissimilar text pairs with no false negatives (Sandes, Teodoro and Melo, 2020).

Each shingle toggles one bit of its text's parity bitmap, selected by hash, so the Hamming distance between bitmaps is a
lower bound on the number of differing shingles. Widths are powers of two, so a bitmap can be XOR-folded to fewer bits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from itemsim.llm.kernels.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from itemsim.llm.kernels.shingles import ROUNDING_TOLERANCE, ShingledTexts
from itemsim.llm.kernels.texts import chunk_slices

_MIN_BITS_PER_SHINGLE = 3
_WORDS_PER_STEP = 1 << 19


def compute_parity_bitmaps(texts: ShingledTexts) -> pa.Array:
    """Compute each text's parity bitmap as a list of 64-bit words."""
    min_words = np.maximum(_MIN_BITS_PER_SHINGLE * np.diff(texts.offsets) / 64, 1)
    widths = 1 << np.ceil(np.log2(min_words)).astype(np.int64)
    text_ids = offsets_to_segment_ids(texts.offsets)
    offsets = sizes_to_offsets(widths)
    bit_idx = texts.hashes.view(np.int64) & (64 * widths[text_ids] - 1)
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(words, offsets[text_ids] + (bit_idx >> 6), 1 << (bit_idx & 63))
    return pa.ListArray.from_arrays(offsets, words)


def find_candidate_pairs(tiles: pa.Array, threshold: float) -> Iterator[np.ndarray]:
    """Yield the probe/non-probe pairs in each tile that could link two clusters, as two rows of document ids.

    A tile is a list of (is_tried, doc_id, root, size, reach, parity) structs, where `is_tried` marks the probes.
    """
    *scalar_columns, bitmaps = tiles.flatten().flatten()
    is_probe, doc_ids, roots, sizes, max_overlaps = (
        column.to_numpy(zero_copy_only=False) for column in scalar_columns
    )
    offsets = sizes_to_offsets(tiles.value_lengths().to_numpy())
    widths = bitmaps.value_lengths().to_numpy()
    words, starts = _fold_bitmaps(bitmaps.flatten().to_numpy(), widths)
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    tile_ids = offsets_to_segment_ids(offsets)[probes]
    target_offsets = np.searchsorted(targets, offsets)
    n_targets = np.diff(target_offsets)[tile_ids]
    for chunk in chunk_slices(n_targets * widths[probes], _WORDS_PER_STEP):
        a = np.repeat(probes[chunk], n_targets[chunk])
        b = targets[concat_ranges(target_offsets[tile_ids[chunk]], n_targets[chunk])]
        total_size = sizes[a] + sizes[b]
        min_overlap = threshold / (1 + threshold) * total_size - ROUNDING_TOLERANCE
        is_eligible = (roots[a] != roots[b]) & (
            np.minimum(max_overlaps[a], max_overlaps[b]) >= min_overlap
        )
        a = a[is_eligible]
        b = b[is_eligible]
        max_distance = (total_size - 2 * min_overlap)[is_eligible]
        width = np.minimum(widths[a], widths[b])
        popcounts = np.bitwise_count(
            words[concat_ranges(starts[a] + width, width)]
            ^ words[concat_ranges(starts[b] + width, width)]
        )
        is_candidate = (
            np.add.reduceat(popcounts, sizes_to_offsets(width)[:-1], dtype=np.int64)
            <= max_distance
        )
        yield np.sort([doc_ids[a[is_candidate]], doc_ids[b[is_candidate]]], axis=0)


def _fold_bitmaps(
    bitmaps: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bitmap at its full and all folded widths, plus start offsets. Width w is stored at `start + w`."""
    starts = sizes_to_offsets(2 * widths)[:-1]
    words = np.zeros(2 * len(bitmaps), np.uint64)
    words[concat_ranges(starts + widths, widths)] = bitmaps.view(np.uint64)
    width = widths.max(initial=0)
    while width := width // 2:
        word_idx = starts[widths > width, None] + width + np.arange(width)
        words[word_idx] = words[word_idx + width] ^ words[word_idx + 2 * width]
    return words, starts
