"""Recompression (Jez, 2015): repeatedly replace runs and pairs of symbols with new symbols.

A symbol's id is a hash of what it replaces, and its top bit marks it as a left or right symbol
for pairing. All tasks therefore agree on ids and pairs without sharing a dictionary, and identical
passages produce identical symbols except near their boundaries.
"""

from dataclasses import dataclass

import numpy as np

from loanloom.llm.common.hashing import combine_hashes
from loanloom.llm.common.ragged import lengths_to_offsets, run_offsets


@dataclass(frozen=True)
class Level:
    """The symbol sequence after a number of compression steps.

    ``names`` holds the symbol ids. Each symbol is fully determined by the words in the span
    ``[lows, highs)``, and ``contexts`` hashes the symbol together with those words. A symbol is
    interior to any passage containing its whole span, so it appears in every copy of that passage.
    """

    names: np.ndarray
    contexts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def compress_runs(level: Level) -> Level:
    """Replace each run of identical symbols with a single symbol.

    A run is delimited by its two neighbors. The first and last runs are dropped because they lack
    a neighbor and cannot be interior to any passage.
    """
    bounds = run_offsets(level.names)[1:-1]
    before, after = bounds[:-1] - 1, bounds[1:]
    symbols = combine_hashes(level.names[before + 1], np.diff(bounds).view(np.uint64))
    neighbor_hashes = combine_hashes(level.contexts[before], level.contexts[after])
    return Level(
        symbols,
        combine_hashes(symbols, neighbor_hashes),
        level.lows[before],
        level.highs[after],
    )


def compress_pairs(level: Level) -> Level:
    """Replace each adjacent left-right symbol pair with a single symbol.

    A left symbol depends on its successor, and a right symbol on its predecessor.
    """
    is_left = level.names >> 63 == 0
    left = np.flatnonzero(is_left[:-1] | ~is_left[1:])
    right = left + 1
    unpaired = level.names[np.where(is_left[left], left, right)]
    is_pair = is_left[left] & ~is_left[right]
    symbols = np.where(
        is_pair, combine_hashes(level.names[left], level.names[right]), unpaired
    )
    contexts = combine_hashes(level.contexts[left], level.contexts[right])
    return Level(symbols, contexts, level.lows[left], level.highs[right])


def recompress(word_hashes: np.ndarray, rounds: int) -> list[Level]:
    """Return all levels, starting from the word hashes. Each round compresses runs, then pairs."""
    positions = np.arange(len(word_hashes))
    levels = [Level(word_hashes, word_hashes, positions, positions + 1)]
    for _ in range(rounds):
        levels.append(compress_runs(levels[-1]))
        levels.append(compress_pairs(levels[-1]))
    return levels


def max_rounds_for_window(window_size: int) -> int:
    """Return the most rounds (at least 1) that keep a typical context within 2/3 of a window."""
    rounds, context_size, symbol_length = 0, 1.0, 1.0
    while (context_size := context_size + 3 * symbol_length) <= 2 * window_size / 3:
        rounds = rounds + 1
        symbol_length = symbol_length * 4 / 3
    return max(rounds, 1)


def anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return each window's anchor: the minimum context hash of its highest-level interior symbols.

    Identical windows have identical anchors, and adjacent windows usually share an anchor.
    """
    anchor_hashes = np.empty(len(starts), np.uint64)
    pending = np.arange(len(starts))
    for level in reversed(recompress(word_hashes, max_rounds_for_window(window_size))):
        if not len(pending):
            break
        num_started = lengths_to_offsets(
            np.bincount(level.lows, minlength=len(word_hashes))
        )
        num_ended = np.cumsum(np.bincount(level.highs, minlength=len(word_hashes) + 1))
        first = num_started[starts[pending]]
        last = num_ended[starts[pending] + window_size] - 1
        found = first <= last
        first, last = first[found], last[found]
        min_hashes = level.contexts[last]
        for step in range((last - first).max(initial=0)):
            np.minimum(
                min_hashes,
                level.contexts[np.minimum(first + step, last)],
                out=min_hashes,
            )
        anchor_hashes[pending[found]] = min_hashes
        pending = pending[~found]
    return anchor_hashes
