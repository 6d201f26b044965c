"""Exact column profiling and pruning. The number of jobs is independent of the column count."""

from collections.abc import Collection, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType, StructField

from loanloom.functions.values import named, nan_to_null
from loanloom.operators.columns import get_columns_by_type, union_all

SPARSE_FRACTION = 0.01


def aggregate_columns(
    df: DataFrame, aggs_by_col: dict[str, Sequence[Column]]
) -> DataFrame:
    """Compute the same aggregates for many columns in one pass, with one row per column_name."""
    structs = [
        struct(lit(name).alias("column_name"), *aggs)
        for name, aggs in aggs_by_col.items()
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def null_profile(df: DataFrame) -> DataFrame:
    """Return column_name, n_rows, n_nulls (including NaN) and null_fraction for each column."""
    n_rows = count("*").alias("n_rows")
    counts = aggregate_columns(
        df,
        {f.name: [n_rows, count(nan_to_null(f)).alias("n_values")] for f in df.schema},
    )
    n_nulls = col("n_rows") - col("n_values")
    return counts.select(
        "column_name",
        "n_rows",
        n_nulls.alias("n_nulls"),
        try_divide(n_nulls, "n_rows").alias("null_fraction"),
    )


def prune_null_columns(
    df: DataFrame, threshold: float = SPARSE_FRACTION, keep: Collection[str] = ()
) -> DataFrame:
    """Drop columns whose null or NaN fraction is at least ``threshold``, except those in ``keep``.

    No columns are dropped from an empty DataFrame.
    """
    candidates = get_columns_by_type(df, exclude=keep)
    if not candidates:
        return df
    exact_threshold = Fraction(str(threshold))
    profile = null_profile(df.select(*map(named, candidates))).collect()
    return df.drop(
        *(
            c.column_name
            for c in profile
            if c.n_rows and c.n_nulls >= exact_threshold * c.n_rows
        )
    )


def compute_column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return column_name, n_values, mode_value, mean_value and max_value per numeric column.

    Null and NaN are ignored. Only integer columns get a mode, with ties going to the smallest value.
    """
    fields = [df.schema[name] for name in cols]
    integer_fields = [f for f in fields if isinstance(f.dataType, IntegralType)]
    continuous_fields = [f for f in fields if f not in integer_fields]
    field_groups = (
        (_compute_integer_stats, integer_fields),
        (_compute_continuous_stats, continuous_fields),
    )
    return union_all(stats_fn(df, group) for stats_fn, group in field_groups if group)


def _compute_integer_stats(df: DataFrame, fields: list[StructField]) -> DataFrame:
    """Derive all statistics from value counts, which are distributed across the cluster."""
    value = col("value").cast("bigint")
    frequency = col("count")
    n_values = F.sum(when(value.isNotNull(), frequency).otherwise(0))
    value_counts = (
        df.unpivot([], [named(f.name) for f in fields], "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a null placeholder row per column so every column is reported even if the input is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit([f.name for f in fields])).alias("column_name")
    )
    mode_sort_key = when(value.isNotNull(), struct(-frequency, value.alias("value")))
    return (
        union_all([value_counts, placeholders])
        .groupBy("column_name")
        .agg(
            n_values.alias("n_values"),
            F.min(mode_sort_key)["value"].alias("mode_value"),
            try_divide(F.sum(value.cast("double") * frequency), n_values).alias(
                "mean_value"
            ),
            F.max(value).cast("double").alias("max_value"),
        )
    )


def _compute_continuous_stats(df: DataFrame, fields: list[StructField]) -> DataFrame:
    def build_aggs(value: Column) -> list[Column]:
        return [
            count(value).alias("n_values"),
            lit(None).cast("bigint").alias("mode_value"),
            avg(value).alias("mean_value"),
            F.max(value).alias("max_value"),
        ]

    return aggregate_columns(
        df, {f.name: build_aggs(nan_to_null(f).cast("double")) for f in fields}
    )
