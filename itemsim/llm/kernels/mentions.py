"""Skip-chain CRF graph construction for a batch of texts: candidate PII tokens, their features and their edges."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from itemsim.llm.kernels.arrays import (
    combine_hashes,
    mix64,
    offsets_to_segment_ids,
    span_hashes,
    find_true_runs,
)
from itemsim.llm.kernels.crf import Graph
from itemsim.llm.kernels.texts import SPACE, flatten_to_code_points, map_code_points

# Feature templates, one row each: token text, word shape, preceding separator, previous word, previous two words, and
# position within a run of lower-case candidates.
TEMPLATES = WORD, LOOK, GAP, PREVIOUS, PREVIOUS_TWO, ROLE = range(6)
CUES = PREVIOUS, PREVIOUS_TWO
# CHAIN edges link adjacent tokens separated by one space. The rest are skip edges to an equal token (EQUAL), a similar
# token (SIMILAR), or either of these when it continues a chain (CHAINED).
EDGE_KINDS = CHAIN, EQUAL, SIMILAR, CHAINED = range(4)

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_JOINER = 8
_ASSIGNS = 16
_LENGTH_BIN_EDGES = (2, 3, 5, 8, 12, 20)
_DISTANCE_BIN_EDGES = (1, 2, 3, 4, 6)
_MIN_SKIP_LENGTH = 3


class Mentions(NamedTuple):
    """The text index and code point span of each CRF variable, plus the graph, whose features are hashes.

    `stands_out` flags salient tokens: those that contain an upper-case letter or a digit, or follow `:` or `=`.
    """

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stands_out: np.ndarray
    graph: Graph


def find_mentions(texts: pa.Array, cues: np.ndarray | None = None) -> Mentions:
    """Create a CRF variable for each candidate token and each token similar to a candidate in the same text.

    Candidates are salient tokens, tokens with a context feature in `cues`, and the lower-case words that follow a
    lower-case candidate up to the next punctuation or, from the third word on, the next repeat of a candidate.
    If `cues` is None, every token is a candidate.
    """
    code_points, offsets = flatten_to_code_points(texts)
    char_classes = map_code_points(code_points, _classify_character, np.uint8)
    lowercased = map_code_points(
        code_points, lambda character: ord(character.lower()[0]) & 0xFFFF, np.uint16
    )
    starts, ends = find_true_runs((char_classes > 0) & (char_classes < _ASSIGNS))
    # Prepend one element so that every token, including the first, is preceded by a gap.
    bounds = np.append(0, np.column_stack([starts, ends]).ravel() + 1)
    gap_classes, shapes = (
        np.bitwise_or.reduceat(np.append(np.uint8(0), char_classes), bounds)[:-1]
        .reshape(-1, 2)
        .T
    )
    token_ids = np.arange(len(starts))
    token_offsets = np.searchsorted(starts, offsets)
    text_ids = offsets_to_segment_ids(token_offsets)
    positions = token_ids - token_offsets[text_ids]
    gap_starts = np.roll(ends, 1)
    is_adjacent = (
        (positions > 0)
        & (starts == gap_starts + 1)
        & (code_points[starts - 1] == SPACE)
    )

    salts, hashes = mix64(np.array(TEMPLATES)), span_hashes(lowercased, starts, ends)
    prev_word = np.roll(hashes, 1) * (positions >= 1)
    prev_bigram = combine_hashes(prev_word, np.roll(hashes, 2) * (positions >= 2))
    # Tokens are similar if they differ at most in case and a trailing "s".
    stems = hashes.copy()
    is_long = ends - starts >= _MIN_SKIP_LENGTH
    ends_with_s = is_long & (lowercased[ends - 1] == ord("s"))
    stems[ends_with_s] = span_hashes(
        lowercased, starts[ends_with_s], ends[ends_with_s] - 1
    )
    stems = combine_hashes(stems, text_ids)

    is_lower = shapes & (_UPPER | _DIGIT) == 0
    is_salient = ~is_lower | (gap_classes & _ASSIGNS > 0)
    contexts = prev_word ^ salts[PREVIOUS], prev_bigram ^ salts[PREVIOUS_TWO]
    has_cue = cues is None or np.any(
        [_is_in(context, cues) for context in contexts], axis=0
    )
    is_run_start = is_lower & (is_salient | has_cue)
    run_pos = _positions_in_runs(is_run_start, is_lower & is_adjacent)
    # Leave repeated tokens to their skip edges, which ordinary neighbours in a chain would otherwise outweigh.
    is_repeat = is_long & (is_salient | (run_pos > 0))
    is_repeat[
        np.flatnonzero(is_repeat)[np.unique(stems[is_repeat], return_index=True)[1]]
    ] = False
    run_pos = _positions_in_runs(
        is_run_start, is_lower & is_adjacent & ~(is_repeat & (run_pos > 2))
    )
    is_candidate = is_salient | (run_pos > 0)
    is_variable = is_candidate | (
        is_long & _is_in(stems, stems[is_candidate & is_long])
    )

    # Tokens included only for their similarity to candidates are chained if those candidates are.
    is_chained = is_adjacent & (
        (is_salient & np.roll(is_salient, 1))
        | ((run_pos > 0) & np.roll(run_pos > 0, 1))
    )
    bigrams = combine_hashes(np.roll(stems, 1), stems)
    is_chained |= (
        is_adjacent
        & is_variable
        & np.roll(is_variable, 1)
        & _is_in(bigrams, bigrams[is_chained])
    )

    var_idx = np.flatnonzero(is_variable)
    starts, ends, text_ids, hashes, is_chained = (
        arr[var_idx] for arr in (starts, ends, text_ids, hashes, is_chained)
    )
    gaps = np.zeros(len(var_idx), np.uint64)
    has_prev = positions[var_idx] > 0
    gaps[has_prev] = span_hashes(
        lowercased, gap_starts[var_idx[has_prev]], starts[has_prev]
    )
    shapes = shapes[var_idx] + 32 * char_classes[starts].astype(np.int64)
    shape_hashes = combine_hashes(shapes, np.digitize(ends - starts, _LENGTH_BIN_EDGES))
    has_next = np.roll(is_chained, -1) & (run_pos[var_idx] > 0)
    roles = combine_hashes(
        1 + np.digitize(run_pos[var_idx], _DISTANCE_BIN_EDGES),
        2 * is_salient[var_idx] + has_next,
    )
    features = (
        np.array(
            [
                hashes,
                shape_hashes,
                gaps,
                prev_word[var_idx],
                prev_bigram[var_idx],
                roles,
            ]
        )
        ^ salts[:, None]
    )

    # Skip edges link each token to the first similar token in the same text.
    chained_idx = np.flatnonzero(is_chained)
    long_idx = np.flatnonzero(is_long[var_idx])
    _, first_idx, stem_ids = np.unique(
        stems[var_idx[long_idx]], return_index=True, return_inverse=True
    )
    sources = long_idx[first_idx[stem_ids]]
    sources, targets = sources[sources != long_idx], long_idx[sources != long_idx]
    is_equal = (hashes[sources] == hashes[targets]) & (
        shape_hashes[sources] == shape_hashes[targets]
    )

    skip_types = np.select([is_chained[targets], is_equal], [CHAINED, EQUAL], SIMILAR)
    edges = np.hstack([[chained_idx - 1, chained_idx], [sources, targets]])
    graph = Graph(
        features, edges, np.append(np.full(len(chained_idx), CHAIN), skip_types)
    )
    return Mentions(
        text_ids,
        starts - offsets[text_ids],
        ends - offsets[text_ids],
        is_salient[var_idx],
        graph,
    )


def _positions_in_runs(
    is_run_start: np.ndarray, continues_run: np.ndarray
) -> np.ndarray:
    """Return each token's 1-based position within its run, or 0 for tokens outside any run."""
    indices = np.arange(len(is_run_start))
    run_starts = np.maximum.accumulate(indices * (is_run_start | ~continues_run))
    return (indices - run_starts + 1) * is_run_start[run_starts]


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(hashes), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _classify_character(character: str) -> int:
    checks = {
        _UPPER: character.isupper(),
        _DIGIT: character.isdigit(),
        _LOWER: character.isalpha(),
        _JOINER: character in "_-",
        _ASSIGNS: character in ":=",
    }
    return next((char_class for char_class, matches in checks.items() if matches), 0)
