"""Vectorized word tokenization and 64-bit hashing of words and n-grams."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airshed.llm.arrays import (
    sizes_to_offsets,
    combine,
    expand_segments,
    mix64,
    pack_binary,
    segment_sums,
    unpack_binary,
)

# Word separator bytes. Non-ASCII characters are never separators.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` is `data[text_starts[t]:text_ends[t]]` and
    contains the words from `bounds[t]` up to, but not including, `bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes, lower: bool = False) -> "Words":
        """Split non-null texts into words, lowercasing ASCII letters first if `lower` is set."""
        # Padding separates the texts and makes it safe to read any word eight bytes at a time.
        left_pad, right_pad, empty = (
            pa.scalar(" " * width, texts.type) for width in (1, 8, 0)
        )
        padded = pc.binary_join_element_wise(left_pad, texts, right_pad, empty)
        data, offsets = unpack_binary(pc.ascii_lower(padded) if lower else padded)
        byte_classes = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(data.tobytes().translate(byte_classes), bool)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        bounds = np.searchsorted(starts, offsets)
        return cls(data, starts, ends, offsets[:-1] + 1, offsets[1:] - 8, bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each selected word."""
        return np.searchsorted(self.bounds, indices, "right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words within a single text."""
        text_indices, offsets = expand_segments(np.maximum(self.counts - length + 1, 0))
        return self.bounds[text_indices] + offsets

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hash all bytes of each selected word."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - starts
        hashes = self._eight_bytes(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word, block = expand_segments(n_extra_blocks)
        pos = 8 * (block + 1)
        extra = self._eight_bytes(
            starts[long_words][word] + pos, lengths[long_words][word] - pos
        )
        hashes[long_words] += segment_sums(
            mix64(extra), sizes_to_offsets(n_extra_blocks)
        )
        return hashes

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of each selected word."""
        return self._words_and_gaps.take(2 * indices)

    def passages(self, indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the text of the word spans starting at `indices`, including inner separators."""
        data = self.data.tobytes()
        byte_ranges = zip(
            self.starts[indices].tolist(), self.ends[indices + lengths - 1].tolist()
        )
        return pa.array([data[lo:hi] for lo, hi in byte_ranges], pa.binary()).view(
            pa.string()
        )

    def _eight_bytes(self, starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        word_bytes = unaligned[starts] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
        return combine(n_remaining.view(np.uint64), word_bytes)

    @cached_property
    def _words_and_gaps(self) -> pa.Array:
        edges = np.column_stack([self.starts, self.ends]).ravel()
        return pack_binary(self.data, np.append(edges, len(self.data)))


def rolling_reduce(
    values: np.ndarray, length: int, merge: Callable = combine
) -> np.ndarray:
    """Reduce each sliding window of `length` values by merging two shorter windows that cover it.

    Computes a rolling hash by default, or a rolling minimum with `np.minimum`.
    """
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        values = merge(values[:-step], values[step:])
        window_size += step
    return values
