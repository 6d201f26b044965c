"""Hashed word shingles and Jaccard similarity settings."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from loanloom.llm.common.hashing import rolling_hashes
from loanloom.llm.common.ragged import distinct
from loanloom.llm.common.words import split_words


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct int64 hashes of each text's word shingles.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words produces a single
    shingle, and a text with no words produces none.
    """
    words = split_words(texts, lower=True)
    word_hashes = words.hashes()
    ngram_hashes = rolling_hashes(word_hashes, shingle_size)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_size:
            shingles = ngram_hashes[start : end - shingle_size + 1]
        else:
            shingles = rolling_hashes(word_hashes[start:end], max(end - start, 1))
        sets.append(distinct(shingles.view(np.int64)))
    return sets


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``shingle`` is the number of words per shingle.
    """

    shingle: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.shingle < 1 or not 0.001 <= self.threshold <= 1:
            raise ValueError("shingle must be positive, and threshold from 0.001 to 1")

    @property
    def fraction(self) -> Fraction:
        """The threshold as a ratio of integers, for exact comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def long_prefix(self, shingles: np.ndarray) -> np.ndarray:
        """Return the prefix of the sorted shingles up to a fixed hash cutoff.

        The prefix holds about 1.4 times as many shingles as a linked set can differ by. All sets
        use the same cutoff, so a shingle found in no other prefix occurs in no other set.
        """
        prefix_ratio = min(1.4 * (1 - self.threshold) + 0.02, 1)
        max_hash = min(int(prefix_ratio * 2**64), 2**64 - 1) - 2**63
        return shingles[: shingles.searchsorted(max_hash, side="right")]
