"""Shingle sets and their min-max hash signatures.

Under a random permutation, two sets have the same minimum with a probability equal to their Jaccard similarity,
and the same holds for the maximum. Keeping both halves the permutations needed for a given signature length.
The estimator stays unbiased and, as the two are negatively correlated, has lower variance than MinHash. See Ji et al.,
"Min-max hash for Jaccard similarity", ICDM 2013.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from carehouse.llm.common.arrays import (
    mix64,
    sizes_to_offsets,
    concat_ranges,
    window_hashes,
)
from carehouse.llm.common.words import split_on_whitespace

_MAX_BAND_WIDTH = 16


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, along with the per-text offsets.

    Texts are tokenised with `split_on_whitespace`. A text shorter than `shingle_size` words produces a single
    shingle of all its words. A text with no words produces none.
    """
    words = split_on_whitespace(texts)
    word_offsets = words.offsets()
    pad_width = shingle_size - 1
    padded = np.insert(words.hashes(), np.repeat(word_offsets[1:], pad_width), 0)
    sizes = np.diff(word_offsets)
    sizes = np.minimum(sizes, np.maximum(sizes - pad_width, 1))
    shingles = window_hashes(padded, shingle_size)[
        concat_ranges(word_offsets[:-1] + pad_width * np.arange(len(texts)), sizes)
    ]

    offsets = sizes_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def signatures(
    shingles: np.ndarray, starts: np.ndarray, permutations: int, seed: int = 0
) -> np.ndarray:
    """Return the per-permutation minima, then maxima, of each non-empty set beginning at an offset in `starts`."""
    values = (shingles >> 32).astype(np.uint32)
    permuted = np.empty_like(values)
    extrema = np.empty((2, permutations, len(starts)), np.uint32)
    # Multiplying by an odd number permutes the 32-bit integers, and the shingle hashes are already well mixed.
    multipliers = (
        mix64(np.arange(1, permutations + 1, dtype=np.uint64) + (seed << 32)).astype(
            np.uint32
        )
        | 1
    )
    for index, multiplier in enumerate(multipliers):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=extrema[0, index])
        np.maximum.reduceat(permuted, starts, out=extrema[1, index])
    return extrema.reshape(2 * permutations, len(starts)).T


@dataclass(frozen=True)
class Banding:
    """An LSH scheme that splits signatures into an even number of `bands`. Sets matching on a band share a bucket."""

    bands: int
    width: int

    @classmethod
    def for_similarity(cls, threshold: float, false_negative_rate: float) -> "Banding":
        """Choose bands so that pairs at the similarity `threshold` are missed at no more than `false_negative_rate`.

        Uses the widest band that gives such a pair a collision probability of at least 0.25, to keep dissimilar
        sets out of the same bucket.
        """
        widths = [
            width for width in range(2, _MAX_BAND_WIDTH + 1) if threshold**width >= 0.25
        ]
        width = max(widths, default=1)
        bands = math.log(false_negative_rate) / math.log(
            max(1 - threshold**width, false_negative_rate)
        )
        return cls(2 * math.ceil(bands / 2), width)

    def buckets(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each set's bucket per band. A band holds only minima or only maxima, so its values are independent."""
        values = signatures(shingles, starts, self.bands * self.width // 2).reshape(
            -1, self.bands, self.width
        )
        buckets = np.arange(self.bands, dtype=np.uint64) << 32
        for index in range(self.width):
            buckets = mix64(buckets + values[:, :, index])
        return buckets.view(np.int64)
