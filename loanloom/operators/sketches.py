"""Approximate column profiling with sketches, whose memory use is independent of cardinality."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from loanloom.functions.values import named, nan_to_null
from loanloom.operators.columns import get_columns_by_type
from loanloom.operators.profile import aggregate_columns

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# Per-partition sketches are first merged into this many groups, so no single task reads them all.
MERGE_GROUPS = 256
# A frequent-items sketch that tracks k values has a count error of at most 2.7 / k of the rows,
# and may omit a value whose count is less than twice that error.
TRACKED_VALUES_FACTOR = 6


def _get_merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def approx_category_counts(df: DataFrame) -> DataFrame:
    """Return column_name, exact n_values and estimated n_categories for each string column."""
    string_cols = get_columns_by_type(df, StringType)
    partial_aggs, final_aggs = [], {}
    for index, name in enumerate(string_cols):
        # Hash the values first, because the sketch ignores empty strings.
        hashed = when(named(name).isNotNull(), xxhash64(named(name)))
        partial_aggs += [
            count(named(name)).alias(f"n_{index}"),
            hll_sketch_agg(hashed, REGISTER_BITS).alias(f"sketch_{index}"),
        ]
        final_aggs[name] = [
            coalesce(F.sum(f"n_{index}"), lit(0)).alias("n_values"),
            hll_sketch_estimate(hll_union_agg(f"sketch_{index}")).alias("n_categories"),
        ]
    return aggregate_columns(
        df.groupBy(_get_merge_group()).agg(*partial_aggs), final_aggs
    )


def approx_modes(
    df: DataFrame, cols: Sequence[str], relative_error: float = 1e-4
) -> DataFrame:
    """Return column_name, exact n_values, mode_value and mode_count for each numeric column.

    With e = ``relative_error`` * n_values, no value's count exceeds that of mode_value by more
    than e, and mode_count is within e of the true count. Nulls and NaNs are ignored.
    """
    max_items_tracked = lit(math.ceil(TRACKED_VALUES_FACTOR / relative_error))
    value_cols = [f"value_{index}" for index in range(len(cols))]
    # Adding zero normalizes -0.0 to 0.0; the sketch would otherwise count them separately.
    values_df = df.select(
        *(nan_to_null(df.schema[name]).cast("double") + 0.0 for name in cols)
    )
    # Spark needs at least one sketch to merge; an all-null row guarantees one for empty input.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select(
        *(lit(None) for _ in cols)
    )

    partial_aggs, final_aggs = [], {}
    for name, value_col in zip(cols, value_cols):
        partial_aggs += [
            count(value_col).alias(f"n_{value_col}"),
            F.min(value_col).alias(f"least_{value_col}"),
            call_function(
                "approx_top_k_accumulate", col(value_col), max_items_tracked
            ).alias(value_col),
        ]
        sketch = call_function(
            "approx_top_k_combine", col(value_col), max_items_tracked
        )
        final_aggs[name] = [
            F.sum(f"n_{value_col}").alias("n_values"),
            F.min(f"least_{value_col}").alias("least"),
            # The sketch counts null as a value, so the mode is one of the top two items.
            call_function("approx_top_k_estimate", sketch, lit(2)).alias("leaders"),
        ]
    sketches_df = (
        values_df.toDF(*value_cols)
        .union(null_row_df)
        .groupBy(_get_merge_group())
        .agg(*partial_aggs)
    )

    # If the sketch returns no value, all counts are within the error bound, so any value is valid.
    top_entry = get(F.filter("leaders", lambda entry: entry["item"].isNotNull()), 0)
    return aggregate_columns(sketches_df, final_aggs).select(
        "column_name",
        "n_values",
        coalesce(top_entry["item"], "least").alias("mode_value"),
        coalesce(top_entry["count"], least("n_values", lit(1))).alias("mode_count"),
    )
