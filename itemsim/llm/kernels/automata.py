"""Suffix automata for cross-parsing texts against reference texts (Ziv and Merhav, 1993)."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from itemsim.llm.kernels.arrays import (
    count_per_segment,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from itemsim.llm.kernels.texts import FlatTexts

# Texts are split into segments of this many bytes, which are parsed in lockstep. Phrases never span segments.
SEGMENT_BYTES = 256


def encode_utf8(texts: FlatTexts) -> FlatTexts:
    """Encode flattened code points as UTF-8 bytes, which keeps the automaton alphabet small for any script."""
    encoded = texts.units.tobytes().decode("utf-32-le").encode()
    extra_bytes = sum(
        count_per_segment(texts.units > limit, texts.offsets)
        for limit in (0x7F, 0x7FF, 0xFFFF)
    )
    return FlatTexts(
        np.frombuffer(encoded, np.uint8), texts.offsets + sizes_to_offsets(extra_bytes)
    )


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Build the suffix automaton of `reference` as (state, byte, next state) transitions, with initial state 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        max_lengths.append(max_lengths[state] + 1)
        suffix_links.append(0)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            transitions.append(dict(transitions[target]))
            max_lengths.append(max_lengths[state] + 1)
            suffix_links.append(suffix_links[target])
            suffix_links[target] = suffix_links[last] = len(transitions) - 1
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = suffix_links[last]
                state = suffix_links[state]
    rows = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(texts: FlatTexts, automata: Sequence[np.ndarray]) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse, per text and automaton. Texts must not contain NUL bytes.

    A byte that does not occur in the reference counts as its own phrase.
    """
    n_segments = -(-np.diff(texts.offsets) // SEGMENT_BYTES)
    text_ids = offsets_to_segment_ids(sizes_to_offsets(n_segments))
    starts = texts.offsets[text_ids] + SEGMENT_BYTES * concat_ranges(0, n_segments)
    segments = sliding_window_view(
        np.append(texts.units, np.zeros(SEGMENT_BYTES, np.uint8)), SEGMENT_BYTES
    )[starts]
    segments[
        np.arange(SEGMENT_BYTES) >= (texts.offsets[text_ids + 1] - starts)[:, None]
    ] = 0
    inputs = np.ascontiguousarray(segments.T)
    return np.column_stack(
        [
            np.bincount(text_ids, _run_automaton(inputs, dfa), len(n_segments))
            for dfa in automata
        ]
    )


def _run_automaton(inputs: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Count phrases per segment with a dense table. Entries are twice the next row offset, +1 if a phrase starts."""
    states, symbols, targets = transitions.T
    alphabet = symbols[states == 0]
    byte_to_column = np.minimum(np.arange(256), 1).astype(np.int32)
    byte_to_column[alphabet] = np.arange(len(alphabet)) + 2
    n_columns = len(alphabet) + 2
    restart_row = np.concatenate(
        [[0, 1], 2 * n_columns * targets[states == 0] + 1]
    ).astype(np.int32)
    table = np.tile(restart_row, targets.max(initial=0) + 1)
    table[n_columns * states + byte_to_column[symbols]] = 2 * n_columns * targets + (
        states == 0
    )

    entries, n_phrases = np.zeros((2, inputs.shape[1]), np.int32)
    for current_bytes in inputs:
        entries = table.take((entries >> 1) + byte_to_column.take(current_bytes))
        n_phrases += entries & 1
    return n_phrases
