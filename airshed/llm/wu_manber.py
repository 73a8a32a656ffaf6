"""Multi-pattern search for word n-grams in a batch of texts, skipping most of the input.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), over words instead
of characters. The scan is vectorized: many cursors advance through separate segments of the text
in lockstep, so each step takes only a few array operations.
"""

import numpy as np
import pyarrow.compute as pc

from airshed.llm.arrays import combine, expand_segments
from airshed.llm.words import Words

_WORDS_PER_CURSOR = 128
_SLOTS_PER_BLOCK = 8
_MAX_SLOT_BITS = 24
_COMPARISON_BATCH_SIZE = 100_000


class WuManber:
    """A matcher for the n-grams of `length` words that begin at `starts` in `source`."""

    def __init__(self, source: Words, starts: np.ndarray, length: int):
        self._source = source
        self._firsts = starts
        self._length = length
        self._block = min(2, length)
        n_bits = min(
            (_SLOTS_PER_BLOCK * len(starts) * length).bit_length(), _MAX_SLOT_BITS
        )
        self._slot_mask = 2**n_bits - 1

        # Shift table: how far a cursor can advance from a block without skipping a pattern's end.
        max_shift = length - self._block + 1
        self._shifts = np.full(2**n_bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(source, starts + length - 1 - shift)] = shift

        buckets = self._buckets(source, starts + length - 1)
        self._patterns_by_bucket = np.argsort(buckets, kind="stable")
        self._sorted_buckets = buckets[self._patterns_by_bucket]

    def find(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of every match within a single text."""
        ends = self._stops(text)
        ends = ends[text.text_of(ends) == text.text_of(ends - self._length + 1)]
        buckets = self._buckets(text, ends)
        lo = np.searchsorted(self._sorted_buckets, buckets)
        hit, offset = expand_segments(
            np.searchsorted(self._sorted_buckets, buckets, "right") - lo
        )
        starts = ends[hit] - self._length + 1
        patterns = self._patterns_by_bucket[lo[hit] + offset]
        is_match = np.zeros(len(starts), bool)
        for batch_start in range(0, len(starts), _COMPARISON_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _COMPARISON_BATCH_SIZE)
            is_match[batch] = self._spelled_alike(text, starts[batch], patterns[batch])
        return starts[is_match], patterns[is_match]

    def _stops(self, text: Words) -> np.ndarray:
        """Return the word indices with a zero shift, where a pattern may end."""
        cursors = np.arange(self._length - 1, len(text), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(text))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def _slots(self, words: Words, ends: np.ndarray) -> np.ndarray:
        """Return the shift table slot of the block ending at each of `ends` (inclusive)."""
        hashes = combine(words.hashes(ends - self._block + 1), words.hashes(ends))
        return (hashes & self._slot_mask).view(np.int64)

    def _buckets(self, words: Words, ends: np.ndarray) -> np.ndarray:
        """Return each n-gram's bucket key, built from the slots of its last and first blocks."""
        prefix_slots = self._slots(words, ends - self._length + self._block)
        return self._slots(words, ends) << _MAX_SLOT_BITS | prefix_slots

    def _spelled_alike(
        self, text: Words, starts: np.ndarray, patterns: np.ndarray
    ) -> np.ndarray:
        offsets = np.arange(self._length)
        text_words = text.spellings((starts[:, None] + offsets).ravel())
        pattern_words = self._source.spellings(
            (self._firsts[patterns, None] + offsets).ravel()
        )
        equal = pc.equal(text_words, pattern_words).to_numpy(zero_copy_only=False)
        return equal.reshape(-1, self._length).all(axis=1)
