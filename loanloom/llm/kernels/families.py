"""Delta-encoded families of similar sets, for fast pairwise intersection sizes.

Each member is stored as a small delta from the family's leader. With indicator vectors, members
``a = l + da`` and ``b = m + db`` share ``l.m + da.m + l.db + da.db`` tokens, so comparing two
families takes only one full set intersection plus operations on the deltas.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np

from loanloom.llm.common import ragged

MAX_MEMBERS = 1024
# Minimum fraction of sketch values a set must share with the first member to join its family.
MIN_AGREEMENT = 0.4
_SKETCH_BOUNDARIES = (np.arange(32) - 16) << 59
_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class Family:
    """Similar sets stored as sorted ``leader`` tokens and ragged per-member ``changes``."""

    leader: np.ndarray
    changes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[np.ndarray]) -> "Family":
        """Build a family from sorted sets, using the first as the leader."""
        changes = [np.setxor1d(sets[0], member, assume_unique=True) for member in sets]
        return cls(
            sets[0],
            np.concatenate(changes),
            ragged.lengths_to_offsets(list(map(len, changes))),
        )

    @cached_property
    def signs(self) -> np.ndarray:
        """The sign of each change: 1 for an added token, -1 for a removed token."""
        return np.where(ragged.isin_sorted(self.changes, self.leader), -1, 1)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each member."""
        return len(self.leader) + ragged.row_sums(self.signs, self.offsets)

    def tokens(self) -> np.ndarray:
        """Return the union of all members' tokens."""
        return ragged.distinct(np.append(self.leader, self.changes))

    def members(self) -> Iterator[np.ndarray]:
        """Yield the sorted tokens of each member."""
        for start, end in pairwise(self.offsets):
            yield np.setxor1d(self.leader, self.changes[start:end], assume_unique=True)

    def overlaps(self, other: "Family") -> np.ndarray:
        """Return the exact intersection size of each member with each member of ``other``."""
        leader_overlap = ragged.isin_sorted(self.leader, other.leader).sum()
        overlaps = (
            leader_overlap
            + self._gains(other.leader)[:, None]
            + other._gains(self.leader)
        )
        if other is self:
            sorted_changes = np.sort(self.changes)
            shared_changes = ragged.distinct(
                sorted_changes[~ragged.run_start_mask(sorted_changes)]
            )
        else:
            shared_changes = np.intersect1d(self.changes, other.changes)
        for start in range(0, len(shared_changes), _COLUMNS_PER_BATCH):
            tokens = shared_changes[start : start + _COLUMNS_PER_BATCH]
            overlaps += (self._changes_of(tokens) @ other._changes_of(tokens).T).astype(
                np.int64
            )
        if other is self:
            np.fill_diagonal(overlaps, self.sizes)
        return overlaps

    def links(self, other: "Family", threshold: Fraction) -> np.ndarray:
        """Return a mask of the member pairs whose Jaccard similarity is at least ``threshold``."""
        numer = threshold.numerator
        denom = threshold.denominator
        return self.overlaps(other) * (numer + denom) >= numer * (
            self.sizes[:, None] + other.sizes
        )

    def prefix_entries(
        self, shared: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices in ``shared`` of the members' prefix tokens, with their size bounds.

        ``shared`` lists, in global order, the tokens that also occur in other families; all other
        tokens sort before them. The overlap of two sets is bounded by the suffix starting at their
        first common token, so its position limits the size of a matching set. Each entry holds
        the minimum member size and the maximum match size over members with that prefix token.
        """
        numer = threshold.numerator
        denom = threshold.denominator
        sort_order = np.argsort(shared)
        sorted_shared = shared[sort_order]
        min_sizes = np.full(len(shared), np.iinfo(np.int64).max)
        max_match_sizes = np.zeros(len(shared), int)
        for member in self.members():
            common = member[ragged.isin_sorted(member, sorted_shared)]
            indices = np.sort(sort_order[np.searchsorted(sorted_shared, common)])
            suffix_lengths = np.arange(len(indices), 0, -1)
            in_prefix = suffix_lengths * denom >= numer * len(member)
            indices = indices[in_prefix]
            suffix_lengths = suffix_lengths[in_prefix]
            min_sizes[indices] = np.minimum(min_sizes[indices], len(member))
            size_limits = suffix_lengths * (numer + denom) // numer - len(member)
            max_match_sizes[indices] = np.maximum(max_match_sizes[indices], size_limits)
        prefix_indices = np.flatnonzero(max_match_sizes)
        return (
            prefix_indices,
            min_sizes[prefix_indices],
            max_match_sizes[prefix_indices],
        )

    def _gains(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted ``tokens``, minus the leader's overlap."""
        return ragged.row_sums(
            self.signs * ragged.isin_sorted(self.changes, tokens), self.offsets
        )

    def _changes_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return a members-by-tokens matrix of change signs for the sorted ``tokens``."""
        indices = np.flatnonzero(ragged.isin_sorted(self.changes, tokens))
        matrix = np.zeros((len(self.sizes), len(tokens)), np.float32)
        columns = np.searchsorted(tokens, self.changes[indices])
        matrix[ragged.positions_to_row_ids(self.offsets, indices), columns] = (
            self.signs[indices]
        )
        return matrix


def group_similar(sets: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Cluster non-empty sorted sets and yield each group's indices, most representative first.

    Similarity is estimated from sketches. A poor grouping affects performance, not correctness.
    """
    for start in range(0, len(sets), MAX_MEMBERS):
        batch = sets[start : start + MAX_MEMBERS]
        sketches = np.array(list(map(_compute_sketch, batch)))
        unassigned = np.arange(len(batch))
        while len(unassigned):
            is_similar = (sketches[unassigned] == sketches[unassigned[0]]).mean(
                axis=1
            ) >= MIN_AGREEMENT
            group = unassigned[is_similar]
            unassigned = unassigned[~is_similar]
            if len(group) > 2:
                unique_hashes = np.unique_all(sketches[group])
                agreement = unique_hashes.counts[unique_hashes.inverse_indices].sum(
                    axis=1
                )
                group = group[np.argsort(-agreement, kind="stable")]
            yield start + group


def _compute_sketch(tokens: np.ndarray) -> np.ndarray:
    """Build a MinHash-style sketch from the first token at or after each boundary.

    The fraction of matching values in two sketches estimates the similarity of their sets.
    """
    return tokens.take(tokens.searchsorted(_SKETCH_BOUNDARIES), mode="wrap")


def find_component_roots(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component. Edges index into ``nodes``."""
    order = np.argsort(nodes)
    ranks = np.argsort(order)
    left = ranks[left]
    right = ranks[right]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return nodes[order[roots[ranks]]]
