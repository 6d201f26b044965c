"""Assign row numbers in sort order without sending an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from loanloom.operators.joins import prepare_null_safe_join
from loanloom.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, a zero-based row number within each ``by`` group in ``order_by`` order.

    The sort range-partitions the rows; ``add_row_numbers_from_partitions`` then numbers them.
    """
    position_exprs = {
        # A constant key avoids Spark's unpartitioned window warning on the small offsets window.
        "_all": lit(0),
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*by, *order_by).withColumns(position_exprs))
    return add_row_numbers_from_partitions(
        sorted_df, "_slice", "_position", output_col, by or ["_all"]
    ).drop("_all")


def add_row_numbers_from_partitions(
    df: DataFrame,
    partition_col: str,
    position_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows from 0, given ordered partitions with consecutive positions in each.

    A row's number is its index within its partition plus the sizes of all preceding partitions, so
    the window only sees one row per group and partition. ``output_col`` replaces ``partition_col``
    and ``position_col``.
    """
    keys = [*by, partition_col]
    cumulative_window = Window.partitionBy(*by).orderBy(partition_col)
    offset = F.sum("_size").over(cumulative_window) - col("_size") - col("_start")
    partition_offsets = (
        df.groupBy(*keys)
        .agg(count("*").alias("_size"), F.min(position_col).alias("_start"))
        .select(*keys, offset.alias("_shift"))
    )
    return df.join(*prepare_null_safe_join(partition_offsets, keys)).select(
        *df.drop(partition_col, position_col).columns,
        (col(position_col) + col("_shift")).alias(output_col)
    )
