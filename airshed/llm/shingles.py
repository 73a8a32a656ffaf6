"""Represent texts as sets of hashed word shingles."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from airshed.llm.arrays import sizes_to_offsets, mix64, segment_sums
from airshed.llm.words import WHITE_SPACE, Words, rolling_reduce


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, deduplicated shingle hashes, where set `i` is `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Hash lowercased shingles of `shingle_size` words. A shorter text is a single shingle."""
        words = Words.split(texts, WHITE_SPACE, lower=True)
        word_hashes = words.hashes()
        shingle_hashes = rolling_reduce(word_hashes, shingle_size)
        sorted_hashes = [
            (
                np.sort(shingle_hashes[start : end - shingle_size + 1])
                if end - start >= shingle_size
                else rolling_reduce(word_hashes[start:end], end - start)
            )
            for start, end in pairwise(words.bounds.tolist())
        ]
        hashes = np.concatenate(sorted_hashes)
        offsets = sizes_to_offsets(list(map(len, sorted_hashes)))
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(hashes[is_first[:-1]], sizes_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def ids(self) -> np.ndarray:
        """Return a non-negative 63-bit hash of each set."""
        return (segment_sums(mix64(self.hashes), self.bounds) >> 1).view(np.int64)
