"""Vectorized word tokenization that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.common.hashing import hash_strings
from loanloom.llm.common.ragged import (
    from_binary_array,
    lengths_to_offsets,
    to_binary_array,
)

WHITESPACE = b" \t\n\x0b\x0c\r"


def ascii_except(excluded_chars: str) -> bytes:
    """Return all ASCII characters not in ``excluded_chars``, for use as separators."""
    return bytes(code for code in range(128) if chr(code) not in excluded_chars)


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch of texts. The words of text i are ``values[offsets[i] : offsets[i + 1]]``.

    ``source`` holds the UTF-8 texts, each followed by a space. ``text_starts`` gives each text's
    byte offset in ``source``, and ``starts`` and ``ends`` give each word's byte range.
    """

    values: pa.LargeStringArray
    offsets: np.ndarray
    source: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def coded(self) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, token_ids = self.coded()
        return hash_strings(vocabulary)[token_ids]


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> TokenizedTexts:
    """Split texts into words on runs of ``separators``, which must include the space character.

    ``lower`` lowercases ASCII letters only. A null text has no words.
    """
    data, byte_offsets = from_binary_array(texts, np.uint8)
    source = np.insert(data, byte_offsets[1:], ord(" ")).tobytes()
    if lower:
        source = source.lower()
    word_mask = source.translate(bytes(code not in separators for code in range(256)))
    boundaries = np.flatnonzero(np.diff(np.frombuffer(word_mask, bool), prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    word_bytes = np.frombuffer(source.translate(None, separators), np.uint8)
    values = to_binary_array(word_bytes, lengths_to_offsets(ends - starts)).view(
        pa.large_string()
    )
    text_starts = byte_offsets + np.arange(len(byte_offsets))
    return TokenizedTexts(
        values, np.searchsorted(starts, text_starts), source, text_starts, starts, ends
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' Unicode code points as a ragged array. Nulls are treated as empty."""
    data, _ = from_binary_array(texts, np.uint8)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
