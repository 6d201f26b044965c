"""Train/test splitting and class rebalancing for data with binary labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from loanloom.functions.draws import hash_uniform

SAMPLING_METHODS = ("none", "undersample", "oversample")
TRAIN_TEST_WEIGHTS = (0.8, 0.2)
# Maximum number of copies of a row that oversampling generates without repartitioning.
COPIES_PER_BLOCK = 1000


class MissingClassError(ValueError):
    """Raised when the data to rebalance or fit is missing one of the two classes."""


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for label 1, label 0, and any other or null label."""

    positives: int
    negatives: int
    others: int = 0

    @property
    def total(self) -> int:
        """The combined number of positive and negative rows."""
        return self.positives + self.negatives

    def require_both(self) -> "ClassCounts":
        """Return these counts, or raise ``MissingClassError`` if either class is empty."""
        if not self.positives or not self.negatives:
            raise MissingClassError(
                f"both classes are needed, but {self.positives} rows have label 1"
                f" and {self.negatives} have label 0"
            )
        return self

    @property
    def positive_copies(self) -> int:
        """The number of times each positive row appears after oversampling."""
        return max(1, self.negatives // self.positives)

    def oversampled(self) -> "ClassCounts":
        """Return the class counts after oversampling."""
        return ClassCounts(self.positives * self.positive_copies, self.negatives)


def filter_labelled(df: DataFrame, label_col: str) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(col(label_col).isin(0, 1))


def count_classes(df: DataFrame, label_col: str) -> ClassCounts:
    """Count both classes in one pass."""
    count_exprs = [count_if(col(label_col) == value) for value in (1, 0)]
    positives, negatives, total_rows = df.agg(*count_exprs, count("*")).collect()[0]
    return ClassCounts(positives, negatives, total_rows - positives - negatives)


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return n_rows per label and, for 0 and 1, class_ratio (the other class's count / n_rows)."""
    is_binary_label = col(label_col).isin(0, 1)
    n_rows = col("n_rows")
    # Labels 0 and 1 share a window partition; every other label gets its own.
    binary_total = F.sum(n_rows).over(
        Window.partitionBy(when(is_binary_label, 0).otherwise(col(label_col)))
    )
    counts_df = df.groupBy(label_col).agg(count("*").alias("n_rows"))
    return counts_df.withColumn(
        "class_ratio", when(is_binary_label, (binary_total - n_rows) / n_rows)
    )


def replicate_rows(
    df: DataFrame, num_copies: Column | int, copy_no: str | None = None
) -> DataFrame:
    """Emit each row ``num_copies`` times; 0 drops it. ``copy_no`` names a copy index column."""
    exploded_copies = posexplode(array_repeat(lit(True), lit(num_copies).cast("int")))
    replicated_df = df.select(
        "*", exploded_copies.alias(copy_no or "_copy_no", "_copy")
    )
    return replicated_df.drop("_copy_no", "_copy")


def _replicate_where(
    df: DataFrame, condition: Column, num_copies: int, copy_no: str | None
) -> DataFrame:
    """Emit rows matching ``condition`` ``num_copies`` times, and the others once.

    All copies of a very rare class would be generated by the few tasks that hold its rows. To
    avoid this skew, the copies are split into blocks that are repartitioned before exploding.
    """
    if num_copies <= COPIES_PER_BLOCK:
        return replicate_rows(df, when(condition, num_copies).otherwise(1), copy_no)
    copy_index_col = copy_no or "_copy_no"
    block_start = col("_first")
    block_starts = sequence(lit(0), lit(num_copies - 1), lit(COPIES_PER_BLOCK))
    copy_indices = sequence(
        block_start, least(block_start + COPIES_PER_BLOCK, lit(num_copies)) - 1
    )
    replicated_df = (
        df.filter(condition)
        .withColumn("_first", explode(block_starts))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(copy_index_col, explode(copy_indices))
        .drop("_first")
    )
    return replicated_df.unionByName(
        df.filter(~condition).withColumn(copy_index_col, lit(0))
    ).drop("_copy_no")


def oversample(
    df: DataFrame,
    label_col: str,
    copy_no: str | None = None,
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Repeat each positive max(1, negatives // positives) times. Non-binary labels are dropped.

    Pass precomputed ``counts`` to avoid an extra scan of the data.
    """
    counts = (counts or count_classes(df, label_col)).require_both()
    return _replicate_where(
        filter_labelled(df, label_col),
        col(label_col) == 1,
        counts.positive_copies,
        copy_no,
    )


def undersample(
    df: DataFrame,
    label_col: str,
    seed: int = 0,
    id_cols: Sequence[str] | None = None,
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Keep every positive, and sample negatives with probability positives / negatives.

    Non-binary labels are dropped. With ``id_cols``, the sample depends only on the seed and the
    IDs; without them, it also depends on the partitioning.
    """
    counts = (counts or count_classes(df, label_col)).require_both()
    fraction = min(1.0, counts.positives / counts.negatives)
    if not id_cols:
        return filter_labelled(df, label_col).sampleBy(
            label_col, {0: fraction, 1: 1.0}, seed
        )
    is_sampled = hash_uniform("sample", seed, *id_cols) < fraction
    return filter_labelled(df, label_col).filter((col(label_col) == 1) | is_sampled)


def validate_sampling_method(method: str) -> None:
    """Raise ``ValueError`` unless ``method`` is a supported sampling method."""
    if method not in SAMPLING_METHODS:
        raise ValueError(
            f"unknown sampling method {method!r}; choose from {SAMPLING_METHODS}"
        )


def rebalance(
    df: DataFrame,
    label_col: str,
    method: str,
    seed: int = 0,
    id_cols: Sequence[str] | None = None,
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Rebalance the classes using ``method``. With 'none', return ``df`` unchanged."""
    validate_sampling_method(method)
    if method == "undersample":
        return undersample(df, label_col, seed, id_cols, counts)
    return oversample(df, label_col, counts=counts) if method == "oversample" else df


def split(
    df: DataFrame,
    weights: Sequence[float] = TRAIN_TEST_WEIGHTS,
    seed: int = 0,
    id_cols: Sequence[str] | None = None,
) -> list[DataFrame]:
    """Assign every row to exactly one split, with sizes roughly proportional to ``weights``.

    With ``id_cols``, a row's split depends only on the seed and its IDs, so duplicates land in
    the same split. Without them, rows are assigned independently and the result depends on the
    partitioning.
    """
    if not weights or min(weights) <= 0:
        raise ValueError(f"the weights of a split must be positive, not {weights}")
    if not id_cols:
        return df.randomSplit([float(weight) for weight in weights], seed)
    cumulative_weights = list(
        accumulate((Fraction(str(weight)) for weight in weights), initial=0)
    )
    bounds = [float(total / cumulative_weights[-1]) for total in cumulative_weights]
    hash_value = hash_uniform("split", seed, *id_cols)

    def filter_hash_range(lower: float, upper: float) -> DataFrame:
        filtered_df = df.filter(hash_value >= lower) if lower > 0 else df
        return filtered_df.filter(hash_value < upper) if upper < 1 else filtered_df

    return [filter_hash_range(lower, upper) for lower, upper in pairwise(bounds)]


def with_split_name(df: DataFrame, id_cols: Sequence[str], seed: int = 0) -> DataFrame:
    """Add split_name ('train' or 'test'), consistent with ``split`` at its default weights."""
    is_train = hash_uniform("split", seed, *id_cols) < TRAIN_TEST_WEIGHTS[0]
    return df.withColumn("split_name", when(is_train, "train").otherwise("test"))


def split_then_oversample(
    df: DataFrame, label_col: str, id_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Add split_name to labelled rows, then oversample the training set by its own class counts."""
    split_df = with_split_name(filter_labelled(df, label_col), id_cols, seed)
    is_train = col("split_name") == "train"
    counts = count_classes(split_df.filter(is_train), label_col).require_both()
    return _replicate_where(
        split_df, is_train & (col(label_col) == 1), counts.positive_copies, None
    )
