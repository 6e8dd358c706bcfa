"""Batches of texts flattened into a single array for vectorised character and word operations."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from itemsim.llm.kernels.arrays import (
    flag_run_starts,
    count_per_segment,
    sizes_to_offsets,
    concat_ranges,
    span_hashes,
    find_true_runs,
)

CHUNK_BYTES = 1 << 19
SPACE, NEWLINE = ord(" "), ord("\n")


class FlatTexts(NamedTuple):
    """Concatenated bytes or code points of texts. Each text ends in one whitespace terminator, counted in `offsets`."""

    units: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The start, end and hash of each word in flattened texts. `offsets` delimits the words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def chunk_slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Split rows into consecutive chunks whose total size, excluding the last row, stays within `chunk_size`."""
    chunk_starts = np.flatnonzero(
        flag_run_starts(sizes_to_offsets(sizes)[:-1] // chunk_size)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(sizes)]))


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the flattened size of each text in bytes, including its terminator."""
    return pc.binary_length(texts).to_numpy() + 1


def flatten_to_bytes(texts: pa.Array) -> FlatTexts:
    """Flatten texts to UTF-8 bytes, terminating each text with a newline."""
    joined = b"\n".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
    return FlatTexts(
        np.frombuffer(joined, np.uint8), sizes_to_offsets(byte_sizes(texts))
    )


def flatten_to_code_points(texts: pa.Array) -> FlatTexts:
    """Flatten texts to code points, terminating each text with a newline."""
    joined = "\n".join([*texts.to_pylist(), ""]).encode("utf-32-le")
    return FlatTexts(
        np.frombuffer(joined, np.uint32),
        sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1),
    )


def remove_spans(texts: FlatTexts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove the given byte spans from the output of `flatten_to_bytes` and convert it back to strings."""
    to_drop = np.zeros(len(texts.units), bool)
    to_drop[concat_ranges(starts, ends - starts)] = to_drop[texts.offsets[1:] - 1] = (
        True
    )
    offsets = texts.offsets - sizes_to_offsets(
        count_per_segment(to_drop, texts.offsets)
    )
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(texts.units[~to_drop])
    )


def is_space(units: np.ndarray) -> np.ndarray:
    """Flag the code units that are ASCII whitespace: a space, or U+0009 to U+000D."""
    return (units == SPACE) | ((units >= 9) & (units <= 13))


def split_words(texts: FlatTexts) -> Words:
    """Split texts on whitespace and hash each word."""
    starts, ends = find_true_runs(~is_space(texts.units))
    return Words(
        starts,
        ends,
        span_hashes(texts.units, starts, ends),
        np.searchsorted(starts, texts.offsets),
    )


def map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Map code points through `func` using a lookup table, calling it once per distinct character."""
    distinct = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct.max(initial=0) + 1, dtype)
    lookup[distinct] = [func(chr(code_point)) for code_point in distinct.tolist()]
    return lookup.take(code_points)


def normalise_texts(texts: pa.Array, should_keep: Callable[[str], bool]) -> FlatTexts:
    """Return the lower-cased code points of the characters that pass `should_keep`, with one space after each run.

    A text with no such characters becomes empty.
    """
    code_points, offsets = flatten_to_code_points(texts)
    code_points = map_code_points(
        code_points, lambda char: ord(char.lower()[0]) if should_keep(char) else SPACE
    )
    to_keep = code_points != SPACE
    to_keep |= np.roll(to_keep, 1)
    return FlatTexts(
        code_points[to_keep],
        offsets - sizes_to_offsets(count_per_segment(~to_keep, offsets)),
    )
