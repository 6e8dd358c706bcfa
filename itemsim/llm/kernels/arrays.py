"""Utilities for ragged arrays (flat values plus offsets) and vectorised hashing."""

import numpy as np

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Flag each value that differs from its predecessor. The first value is always flagged."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true at positions covered by any of the ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def flag_duplicates(
    keys: np.ndarray, secondary_keys: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: keys that occur more than once, and one representative occurrence of each distinct key.

    Equal keys with different `secondary_keys` are not duplicates. Such keys may have several representatives.
    """
    order = np.argsort(keys)
    is_run_start = flag_run_starts(keys[order])
    if secondary_keys is not None:
        is_run_start |= flag_run_starts(secondary_keys[order])
    is_duplicate, is_representative = np.empty((2, len(keys)), bool)
    is_duplicate[order], is_representative[order] = (
        ~(is_run_start & np.roll(is_run_start, -1)),
        is_run_start,
    )
    return is_duplicate, is_representative


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair. Either `first` must already be a hash, or both values must be small."""
    return mix64(
        first.astype(np.uint64, copy=False) * _FIRST
        + second.astype(np.uint64, copy=False)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` values starting at each position, by doubling. Windows past the end are invalid."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes, np.roll(hashes, -step))
        covered = covered + step
    return hashes


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of an array, reading eight bytes at a time. Spans must be non-empty."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    n_bytes = (ends - starts) * data.itemsize
    n_chunks = (n_bytes + 7) >> 3
    offsets = sizes_to_offsets(n_chunks)
    chunk_idx = concat_ranges(0, n_chunks)
    chunks = uint64_view[np.repeat(starts * data.itemsize, n_chunks) + 8 * chunk_idx]
    chunks[offsets[1:] - 1] <<= (8 * (-n_bytes & 7)).astype(np.uint64)
    return combine_hashes(
        np.add.reduceat(combine_hashes(mix64(chunks), chunk_idx), offsets[:-1]), n_bytes
    )
