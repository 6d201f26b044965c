"""64-bit string hashes, rolling n-gram hashes and winnowing."""

import numpy as np
import pyarrow as pa
import xxhash

from loanloom.llm.common.ragged import run_start_mask, window_starts

# Odd multipliers for two independent polynomial hashes.
BASE = 0x9E3779B97F4A7C15
SECONDARY_BASE = 0xC2B2AE3D27D4EB4F
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * np.uint64(BASE) + second)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def rolling_hashes(
    symbols: np.ndarray, ngram_size: int, base: int = BASE
) -> np.ndarray:
    """Compute the rolling hash of every n-gram, in time independent of ``ngram_size``.

    The difference of two polynomial prefix sums is the n-gram's polynomial times a power of the
    base. Multiplying by the modular inverse of that power makes the hash position-independent.
    """
    num_ngrams = len(symbols) - ngram_size + 1
    if num_ngrams <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers(base, len(symbols)), out=prefix_sums[1:])
    hashes = prefix_sums[ngram_size:] - prefix_sums[:num_ngrams]
    hashes *= _powers(pow(base, -1, 1 << 64), num_ngrams)
    return mix64(hashes)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, rightmost on ties.

    Only the upper 32 bits are compared, so the lower 32 bits can encode the position.
    """
    sort_keys = (hashes | _LOW_32_MASK) - np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        current_width += step
    return (~sort_keys & _LOW_32_MASK).view(np.int64)


def winnow(
    symbols: np.ndarray, offsets: np.ndarray, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash n-gram in each window of a row.

    Selection depends only on the window, so two rows sharing ``window_size`` consecutive symbols
    are guaranteed to select the same n-gram at the same offset within the match. Rows shorter
    than the window produce no fingerprints.
    """
    hashes = rolling_hashes(symbols, ngram_size)
    positions = sliding_argmin(hashes, window_size - ngram_size + 1)[
        window_starts(offsets, window_size)
    ]
    positions = positions[run_start_mask(positions)]
    return positions, hashes[positions]
