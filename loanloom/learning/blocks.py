"""Labelled rows cached as NumPy matrices, for aggregation passes shared across models."""

import gc
import math
import threading
from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property, reduce
from itertools import groupby
from operator import methodcaller
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from loanloom.shipping import ship_package
from loanloom.sources.scratch import enable_checkpoints

NUM_BINS = 32
# Approximate number of evenly spaced rows sampled to compute quantile bin edges, as in MLlib.
BINNING_SAMPLE_ROWS = 10_000
# Approximate limit on the number of upstream tasks whose partial sums one task merges.
_FAN_IN = 32
# Partial sums are merged on the driver only if they contain at most this many values in total.
_DRIVER_VALUES = 6_000
# Target number of values per reduce task; small aggregates share a task.
_TASK_VALUES = 500_000
# Binned blocks are large to amortise histogram overhead. Blocks of doubles must fit in a CPU cache.
_MAX_STORED_BLOCK_ROWS = 130_000
_DOUBLE_ROWS = 2_500


class Block(NamedTuple):
    """A batch of rows from one partition. ``numbers`` holds row ids, unique across the table.

    ``features`` has shape (features, rows), so selecting a feature subset is cheap. The last two
    fields are the total weight of the preceding rows in the partition and of the whole partition.
    """

    numbers: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    features: np.ndarray
    weight_before: float = 0.0
    partition_weight: float = 0.0


class _StoredBlock(NamedTuple):
    """Downcast label, weight and feature columns for the rows starting at row id ``first``."""

    first: int
    columns: list[np.ndarray]
    weight_before: float
    partition_weight: float

    def blocks(self, kind: type, size: int) -> Iterator[Block]:
        """Yield blocks of at most ``size`` rows, with features cast to dtype ``kind``."""
        weight_before = self.weight_before
        for start in range(0, len(self.columns[0]), size):
            labels, weights, *values = (
                column[start : start + size] for column in self.columns
            )
            row_ids = self.first + start + np.arange(len(labels), dtype=np.uint64)
            labels = labels.astype(float)
            weights = weights.astype(float)
            features = np.array(values, kind)
            yield Block(
                row_ids, labels, weights, features, weight_before, self.partition_weight
            )
            weight_before += weights.sum()


class AggregateSpec(NamedTuple):
    """The number of values in an aggregate, and a finalizer that extracts what training needs."""

    size: int
    of: Callable[[np.ndarray], object] = lambda total: total


class Blocks:
    """A table's blocks, cached and checkpointed to survive executor loss.

    Backed by an RDD because a feature search scans the blocks thousands of times and would
    otherwise incur query planning overhead on every pass.
    """

    def __init__(self, stored_rdd: RDD, kind: type = float, size: int = _DOUBLE_ROWS):
        self._stored = stored_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self._stored.checkpoint()
        self._rows = stored_rdd.map(lambda block: len(block.columns[0])).sum()
        self._blocks = stored_rdd.flatMap(methodcaller("blocks", kind, size))
        self._partitions = max(stored_rdd.getNumPartitions(), 1)
        self._binned = None
        self._binning = threading.Lock()

    @classmethod
    def of(cls, df: DataFrame) -> "Blocks":
        """Build blocks from a DataFrame of doubles: label, weight, then the feature columns."""
        ship_package(df.sparkSession)
        enable_checkpoints(df.sparkSession)
        num_cols = len(df.columns)

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch({"matrix": [to_matrix(batch.columns).tobytes()]})

        def deserialize(
            partition_id: int, rows: Iterator[tuple]
        ) -> Iterator[_StoredBlock]:
            matrices = (
                np.frombuffer(buffer).reshape(-1, num_cols) for (buffer,) in rows
            )
            chunks = list(
                _concat_batches(
                    list(map(_downcast_lossless, matrix.T)) for matrix in matrices
                )
            )
            weights = [columns[1].sum(dtype=float) for columns in chunks]
            first_row_id = partition_id << 32
            for chunk_idx, columns in enumerate(chunks):
                yield _StoredBlock(
                    first_row_id, columns, sum(weights[:chunk_idx]), sum(weights)
                )
                first_row_id += len(columns[0])

        return cls(
            df.mapInArrow(serialize, "matrix binary").rdd.mapPartitionsWithIndex(
                deserialize
            )
        )

    def release(self) -> None:
        """Unpersist the cached blocks, including any binned copy."""
        self._stored.unpersist()
        if self._binned:
            self._binned[0].release()

    def sum(
        self,
        compute_partials: Callable[[Block], Sequence[np.ndarray]],
        specs: Sequence[AggregateSpec] = (),
    ) -> list:
        """Sum each array returned by ``compute_partials`` over all blocks in a single pass.

        Returns an empty list if there are no rows. Given one spec per array, returns the finalized
        aggregates instead. Large sums then stay on the executors, where they are merged in
        partition order so that rounding is deterministic.
        """

        def sum_partition(
            partition_id: int, blocks: Iterator[Block]
        ) -> Iterator[tuple]:
            _exclude_modules_from_gc()
            for agg_idx, total in enumerate(
                reduce(_add_partial_sums, map(compute_partials, blocks), [])
            ):
                yield (agg_idx, partition_id), total

        def finalize(entry: tuple) -> tuple:
            (agg_idx, _), total = entry
            return agg_idx, specs[agg_idx].of(total) if specs else total

        sums_rdd = self._blocks.mapPartitionsWithIndex(sum_partition)
        num_partials = self._partitions
        size = sum(spec.size for spec in specs)
        if num_partials > 1 and num_partials * size <= _DRIVER_VALUES:
            partition_sums = sums_rdd.mapPartitions(
                lambda entries: [[total for _, total in entries]]
            )
            totals = partition_sums.treeReduce(
                _add_partial_sums, math.ceil(math.log(num_partials, _FAN_IN))
            )
            return (
                [spec.of(total) for spec, total in zip(specs, totals)]
                if specs
                else totals
            )
        while num_partials > 1:
            num_tasks = math.ceil(num_partials * size / _TASK_VALUES)
            num_partials = math.ceil(num_partials / _FAN_IN)
            sums_rdd = _merge_partial_sums(
                sums_rdd, num_partials, min(num_tasks, num_partials * len(specs))
            )
        finalized_rdd = sums_rdd.map(finalize)
        results = dict(finalized_rdd.collect())
        # Otherwise shuffle files from thousands of passes accumulate until the driver runs GC.
        finalized_rdd.cleanShuffleDependencies()
        return [results[agg_idx] for agg_idx in sorted(results)]

    @cached_property
    def moments(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Feature means, inverse standard deviations (0 if constant) and the total weight."""
        total_weight, sums = self.sum(
            lambda block: [block.weights.sum(), block.features @ block.weights]
        )
        approx_mean = sums / total_weight

        def compute_central_moments(block: Block) -> list[np.ndarray]:
            return [
                block.weights @ (block.features.T - approx_mean) ** power / total_weight
                for power in (1, 2)
            ]

        mean_error, second_moment = self.sum(compute_central_moments)
        # A constant feature deviates from its computed mean only by the mean's rounding error.
        has_variance = second_moment > 2 * mean_error**2
        stddevs = np.sqrt(np.where(has_variance, second_moment - mean_error**2, np.inf))
        return approx_mean + mean_error, 1 / stddevs, total_weight

    @property
    def binned(self) -> tuple["Blocks", np.ndarray]:
        """The blocks with values replaced by bin indices, and each feature's upper bin edges."""
        with self._binning:
            if self._binned is None:
                stride = math.ceil(self._rows / BINNING_SAMPLE_ROWS)
                sample_rdd = self._blocks.mapPartitionsWithIndex(
                    lambda idx, blocks: _sample_by_stride(stride, idx, blocks)
                )
                weights, features = map(np.hstack, zip(*sample_rdd.collect()))
                edges = np.array(
                    [_compute_bin_edges(values, weights) for values in features]
                )

                def bin_features(block: _StoredBlock) -> _StoredBlock:
                    bins = map(np.uint8, map(np.searchsorted, edges, block.columns[2:]))
                    return block._replace(columns=[*block.columns[:2], *bins])

                self._binned = (
                    Blocks(
                        self._stored.map(bin_features), np.uint8, _MAX_STORED_BLOCK_ROWS
                    ),
                    edges,
                )
            return self._binned


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack columns of doubles into a matrix. Raise ValueError on null, NaN or infinite values."""
    matrix = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )
    if not np.isfinite(matrix).all():
        raise ValueError("a feature is null, NaN or infinite")
    return matrix


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast doubles to the smallest dtype that represents every value exactly."""
    values = values.copy()
    with np.errstate(invalid="ignore", over="ignore"):
        casts = (values.astype(dtype) for dtype in (np.int8, np.int16, np.float32))
        return next((cast for cast in casts if np.array_equal(cast, values)), values)


def _concat_batches(batches: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive batches while they fit within ``_MAX_STORED_BLOCK_ROWS`` rows."""
    buffer = []
    for columns in batches:
        if (
            buffer
            and sum(len(batch[0]) for batch in [*buffer, columns])
            > _MAX_STORED_BLOCK_ROWS
        ):
            yield list(map(np.concatenate, zip(*buffer)))
            buffer = []
        buffer.append(columns)
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


def _add_partial_sums(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return list(map(np.add, left, right) if left and right else left or right)


def _merge_partial_sums(sums_rdd: RDD, num_groups: int, num_tasks: int) -> RDD:
    """Merge partial sums keyed by (aggregate, source) in groups of ``_FAN_IN`` sources.

    The result is keyed by (aggregate, group).
    """

    def get_group_id(key: tuple[int, int]) -> int:
        agg_idx, source_idx = key
        return agg_idx * num_groups + source_idx // _FAN_IN

    def sum_groups(entries: Iterator[tuple]) -> Iterator[tuple]:
        _exclude_modules_from_gc()
        for group_id, group in groupby(entries, lambda entry: get_group_id(entry[0])):
            yield divmod(group_id, num_groups), reduce(
                np.add, (total for _, total in group)
            )

    return sums_rdd.repartitionAndSortWithinPartitions(
        num_tasks, get_group_id
    ).mapPartitions(sum_groups)


@cache
def _exclude_modules_from_gc() -> None:
    """Exclude existing objects from the worker's per-task GC, which is slower than a short pass."""
    gc.freeze()


def _sample_by_stride(
    stride: int, partition_id: int, blocks: Iterator[Block]
) -> Iterator[tuple]:
    """Yield weights and features for every ``stride``-th row, from a partition-seeded offset."""
    offset = np.random.default_rng(partition_id).integers(stride)
    for block in blocks:
        if offset < len(block.weights):
            yield block.weights[offset::stride], block.features[
                :, offset::stride
            ].copy()
        offset = (offset - len(block.weights)) % stride


def _compute_bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return upper edges for bins of roughly equal weight, padded with infinity.

    Each finite edge is the midpoint between two adjacent distinct values.
    """
    distinct, inverse_indices = np.unique(values, return_inverse=True)
    edges = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    if len(edges) > NUM_BINS:
        value_weights = np.bincount(inverse_indices, weights)
        quantile_ranks = np.arange(1, NUM_BINS)
        weight_midpoints = (value_weights.cumsum() - value_weights / 2)[1:]
        nearest_indices = weight_midpoints.searchsorted(
            quantile_ranks * weights.sum() / NUM_BINS, side="right"
        )
        # Several quantiles can map to one frequent value; shift the duplicates to later values.
        edge_indices = (
            np.maximum.accumulate(nearest_indices - quantile_ranks) + quantile_ranks
        )
        edges = edges[edge_indices[edge_indices < len(weight_midpoints)]]
    return np.pad(edges, (0, NUM_BINS - len(edges)), constant_values=np.inf)
