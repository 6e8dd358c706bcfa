"""Approximate search for many passages using the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

A passage of m characters that matches with at most k edits keeps at least m + 1 - q(k + 1) q-grams intact, all on k + 1
adjacent diagonals. Shared q-grams are therefore counted in diagonal bands that overlap by k, and only bands with enough
hits are aligned. The filter has no false negatives. Exact word n-gram matches are looked up by hash.
"""

import numpy as np
import pyarrow as pa

from itemsim.llm.kernels.alignment import Sequences, banded_edit_distances
from itemsim.llm.kernels.arrays import (
    flag_run_starts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    window_hashes,
)
from itemsim.llm.kernels.texts import (
    FlatTexts,
    normalise_texts,
    chunk_slices,
    split_words,
)

# The edit budget of a short passage is capped so that at least this many of its q-grams stay intact.
MIN_INTACT = 8

_BAND_BITS = 4
_HITS_PER_STRETCH = 1 << 19
_REGIONS_PER_BATCH = 1 << 13
_GROUP_SIZES = (48, 8, 1)
_FAR = 1 << 61
_MULTIPLIER = np.uint32(0x9E3779B1)


class PassageIndex:
    """Inverted index of the character q-grams and word n-grams (n = `run_words`) of a set of items.

    Every window of `length` characters in an item is a passage. An item shorter than `length` is treated as a
    single passage.
    """

    def __init__(
        self,
        items: pa.Array,
        length: int,
        min_length: int,
        error_rate: float,
        q: int,
        run_words: int = 13,
    ):
        units, offsets = flat_items = normalise_texts(items, str.isalnum)
        sizes = np.diff(offsets) - 1
        self.q = q
        self.run_words = run_words
        self.item_of = np.flatnonzero(sizes >= min_length)
        self.units, self.lengths = units, np.minimum(sizes, length)[self.item_of]
        self.first_starts = offsets[self.item_of]
        self.last_starts = self.first_starts + sizes[self.item_of] - self.lengths
        max_budgets = np.maximum((self.lengths + 1 - MIN_INTACT) // q - 1, 0)
        self.budgets = np.minimum(
            (error_rate * self.lengths + 1e-9).astype(np.int64), max_budgets
        )
        self.needed = self.lengths + 1 - q * (self.budgets + 1)

        ngrams, item_ids = _hash_word_ngrams(flat_items, run_words)
        meets_min_length = sizes[item_ids] >= min_length
        self._runs, self._run_items = _distinct_pairs(
            ngrams[meets_min_length], item_ids[meets_min_length]
        )

        self._bits = min(max((4 * len(units)).bit_length(), 20), 24)
        slots = self._slots(units)
        self._positions = np.argsort(slots, kind="stable").astype(np.int32)
        self._slot_offsets = sizes_to_offsets(
            np.bincount(slots, minlength=1 << self._bits)
        ).astype(np.int32)
        self._is_filled = np.diff(self._slot_offsets) > 0
        self._has_run = np.zeros(1 << self._bits, bool)
        self._has_run[self._runs >> (64 - self._bits)] = True

    @classmethod
    def restored(cls, fields: dict) -> "PassageIndex":
        """Rebuild an index from its `vars()`, which, unlike the class, can be pickled without the library installed."""
        index = cls.__new__(cls)
        vars(index).update(fields)
        return index

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return sorted (text, item, edits) rows, one per matching pair, with the edit distance of its best passage.

        A shared word n-gram counts as a match with zero edits.
        """
        units, offsets = flat_texts = normalise_texts(texts, str.isalnum)
        slots = self._slots(units)
        matches = [self._shared_runs(flat_texts)]
        text_positions = np.flatnonzero(
            self._is_filled.take(slots) & bool(len(self.needed))
        )
        posting_starts = self._slot_offsets.take(slots[text_positions])
        counts = self._slot_offsets.take(slots[text_positions] + 1) - posting_starts
        for chunk in chunk_slices(counts, _HITS_PER_STRETCH):
            # Overlap chunks by more than the length of a match so that none is lost at a boundary.
            window = slice(chunk.start, chunk.stop + 2 * self.lengths.max())
            item_positions = self._positions.take(
                concat_ranges(posting_starts[window], counts[window])
            )
            regions = self._regions(
                np.repeat(text_positions[window], counts[window]) - item_positions,
                item_positions,
            )
            matches.append(self._verify(regions, flat_texts))
        matches = np.unique(np.concatenate(matches), axis=0)
        return matches[flag_run_starts(matches[:, 0]) | flag_run_starts(matches[:, 1])]

    def _shared_runs(self, texts: FlatTexts) -> np.ndarray:
        """Return a (text, item, 0) row for each text and item that share a word n-gram."""
        ngrams, text_ids = _hash_word_ngrams(texts, self.run_words)
        is_candidate = self._has_run[ngrams >> (64 - self._bits)]
        ngrams, text_ids = _distinct_pairs(ngrams[is_candidate], text_ids[is_candidate])
        posting_starts = np.searchsorted(self._runs, ngrams)
        counts = np.searchsorted(self._runs, ngrams, "right") - posting_starts
        pairs = [np.empty(0, np.int64)]
        for chunk in chunk_slices(counts, _HITS_PER_STRETCH):
            item_ids = self._run_items[
                concat_ranges(posting_starts[chunk], counts[chunk])
            ]
            pairs.append(
                np.unique(np.repeat(text_ids[chunk] << 32, counts[chunk]) + item_ids)
            )
        pairs = np.concatenate(pairs)
        return np.column_stack([pairs >> 32, pairs & 0xFFFFFFFF, np.zeros_like(pairs)])

    def _slots(self, units: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a table slot. Collisions can only inflate the hit counts."""
        slots = np.zeros(max(len(units) - self.q + 1, 0), np.uint32)
        for offset in range(self.q):
            slots += units[offset : offset + len(slots)]
            slots *= _MULTIPLIER
        return slots >> (32 - self._bits)

    def _regions(self, diagonals: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Find the (band, passage) candidates with enough shared q-grams to satisfy the q-gram lemma.

        Returns four rows: band, item, passage start, and the edit distance lower bound implied by the hit count.
        """
        overlap = int(self.budgets.max())
        stride = 1 << _BAND_BITS
        keys = (diagonals >> _BAND_BITS << 32) + positions
        band_pos = diagonals & (stride - 1)
        overlap_keys = [
            keys[band_pos < overlap - stride * i] - ((i + 1) << 32)
            for i in range(-(-overlap // stride))
        ]
        hits = np.sort(np.concatenate([keys, *overlap_keys]))

        lookahead = hits[self.needed.min() - 1 :]
        anchors = np.flatnonzero(
            lookahead - hits[: len(lookahead)] <= self.lengths.max() - self.q
        )
        item_ids = np.maximum(
            np.searchsorted(self.first_starts, hits[anchors] & 0xFFFFFFFF, "right") - 1,
            0,
        )
        # Each anchor hit represents the passages that start after the previous hit and cover enough subsequent hits.
        band_keys = hits[anchors] >> 32 << 32
        spans = self.lengths[item_ids] - self.q
        padded = np.concatenate([[-_FAR], hits, [_FAR]])
        end_hits = padded.take(anchors + self.needed[item_ids], mode="clip")
        min_starts = np.maximum.reduce(
            [
                band_keys + self.first_starts[item_ids],
                padded[anchors] + 1,
                end_hits - spans,
            ]
        )
        n_starts = np.maximum(
            np.minimum(hits[anchors], band_keys + self.last_starts[item_ids])
            + 1
            - min_starts,
            0,
        )
        regions, (anchors, item_ids, spans) = concat_ranges(
            min_starts, n_starts
        ), np.repeat([anchors, item_ids, spans], n_starts, 1)
        n_missing = (
            spans + 1 - (np.searchsorted(hits, regions + spans, "right") - anchors)
        )
        return np.array(
            [
                regions >> 32,
                item_ids,
                regions & 0xFFFFFFFF,
                np.maximum(-(-n_missing // self.q), 0),
            ]
        )

    def _verify(self, regions: np.ndarray, flat_texts: FlatTexts) -> np.ndarray:
        """Verify each candidate passage by banded alignment against every text that its band crosses.

        For each (text, item) pair, align the most promising passage first, then only those that could still beat it.
        These are pruned in ever smaller groups of neighbours, whose shared substring gives a lower bound on the edits.
        """
        (bands, item_ids, starts, _), (units, offsets) = regions, flat_texts
        max_edits = int(self.budgets.max())
        band_width = (1 << _BAND_BITS) + max_edits
        region_starts = (bands << _BAND_BITS) + starts
        first_text = np.searchsorted(offsets[1:], region_starts, "right")
        n_texts = (
            np.searchsorted(
                offsets[:-1], region_starts + self.lengths[item_ids] + band_width
            )
            - first_text
        )
        text_ids, (bands, item_ids, starts, min_edits) = concat_ranges(
            first_text, n_texts
        ), np.repeat(regions, n_texts, 1)
        targets = Sequences(units, offsets[text_ids], np.diff(offsets)[text_ids])

        def align_shared_substrings(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            shared = Sequences(
                self.units,
                starts[last],
                self.lengths[item_ids[last]] - starts[last] + starts[first],
            )
            min_diagonals = (
                (bands[last] << _BAND_BITS) + shared.starts - targets.starts[last]
            )
            edits = np.zeros(len(last), np.int64)
            overlapping = np.flatnonzero(shared.lengths > 0)
            for batch in chunk_slices(np.ones_like(overlapping), _REGIONS_PER_BATCH):
                idx = overlapping[batch]
                pairs = shared.take(idx), targets.take(last[idx])
                edits[idx] = banded_edit_distances(
                    *pairs, min_diagonals[idx], band_width, max_edits, anywhere=True
                )
            return edits

        order = np.lexsort((min_edits, item_ids, text_ids))
        is_pair_start = flag_run_starts(text_ids[order]) | flag_run_starts(
            item_ids[order]
        )
        top_idx = order[is_pair_start]
        pair_ids = np.empty_like(order)
        pair_ids[order] = np.cumsum(is_pair_start) - 1
        best = np.minimum(
            align_shared_substrings(top_idx, top_idx),
            self.budgets[item_ids[top_idx]] + 1,
        )
        min_edits[top_idx] = best
        pending = np.argsort(pair_ids, kind="stable")
        for group_size in _GROUP_SIZES:
            pending = pending[min_edits[pending] < best[pair_ids[pending]]]
            run_starts = np.flatnonzero(
                flag_run_starts(pair_ids[pending]) | flag_run_starts(bands[pending])
            )
            run_pos = starts[pending] - np.repeat(
                starts[pending[run_starts]], np.diff(run_starts, append=len(pending))
            )
            group_starts = np.flatnonzero(
                (run_pos == 0) | flag_run_starts(run_pos // group_size)
            )
            n_members = np.diff(group_starts, append=len(pending))
            edits = align_shared_substrings(
                pending[group_starts], pending[group_starts + n_members - 1]
            )
            min_edits[pending] = np.maximum(
                min_edits[pending], np.repeat(edits, n_members)
            )
            np.minimum.at(
                best,
                pair_ids[pending[group_starts[n_members == 1]]],
                edits[n_members == 1],
            )
        return np.column_stack(
            [text_ids[top_idx], self.item_of[item_ids[top_idx]], best]
        )[best <= self.budgets[item_ids[top_idx]]]


def _hash_word_ngrams(texts: FlatTexts, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each n-gram of `n_words` words. N-grams never span texts."""
    words = split_words(texts)
    text_ids = offsets_to_segment_ids(words.offsets)
    in_bounds = np.arange(len(text_ids)) + n_words <= words.offsets[text_ids + 1]
    return window_hashes(words.hashes, n_words)[in_bounds], text_ids[in_bounds]


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((second, first))
    unique_idx = order[flag_run_starts(first[order]) | flag_run_starts(second[order])]
    return first[unique_idx], second[unique_idx]
