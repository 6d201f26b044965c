"""Aggregate to one row per key. Null keys form one group; null and NaN values are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import AtomicType, FractionalType, NumericType, StructField

from loanloom.functions.values import named, order_free_mean, nan_to_null
from loanloom.operators.columns import get_columns_by_type
from loanloom.operators.joins import prepare_null_safe_join


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that have more than one row, with their n_rows and n_distinct_rows."""
    return (
        df.groupBy(*map(named, df.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("n_rows"), count("*").alias("n_distinct_rows"))
        .filter(col("n_rows") > 1)
    )


def split_duplicated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with duplicate keys and rows with unique keys."""
    duplicate_keys = (
        df.groupBy(*keys).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    duplicate_keys, condition = prepare_null_safe_join(duplicate_keys, keys)
    return df.join(duplicate_keys, condition, "left_semi"), df.join(
        duplicate_keys, condition, "left_anti"
    )


def count_where(
    df: DataFrame, keys: Sequence[str], condition: Column, output_col: str
) -> DataFrame:
    """Count the rows that satisfy ``condition`` for each key, as an int."""
    return df.groupBy(*keys).agg(count_if(condition).cast("int").alias(output_col))


def group_mean(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    weight_col: str | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Compute the mean of each column per key, as a double with the original column name.

    Rows are weighted by ``weight_col``. ``count_as`` names an optional row count column.
    """
    count_exprs = [count("*").alias(count_as)] if count_as else []
    return df.groupBy(*keys).agg(
        *count_exprs, *(_mean(df.schema[name], weight_col) for name in cols)
    )


def _mean(field: StructField, weight_col: str | None) -> Column:
    return order_free_mean(field, col(weight_col) if weight_col else None).alias(
        field.name
    )


def group_mode(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the mode of each column per key, breaking ties by the smallest value.

    Rows are weighted by ``weight_col``. Spark's ``mode`` holds all of a key's values in one task's
    memory. Grouping by (key, column, value) instead distributes a hot key across tasks.
    """
    fields = [df.schema[name] for name in cols]
    # Unpivot into one value column per data type. Each row populates only the one for its type.
    value_cols = {
        t: f"_value_{n}"
        for n, t in enumerate(dict.fromkeys(f.dataType for f in fields))
    }
    typed_nulls = {
        value_col: lit(None).cast(data_type)
        for data_type, value_col in value_cols.items()
    }

    def build_value_struct(col_index: int, field: StructField) -> Column:
        values = typed_nulls | {value_cols[field.dataType]: nan_to_null(field)}
        return struct(
            lit(col_index).alias("_slot"), *(v.alias(c) for c, v in values.items())
        )

    def build_mode_expr(col_index: int, field: StructField) -> Column:
        value_col = value_cols[field.dataType]
        sort_key = when(col("_slot") == col_index, struct(-col("_votes"), value_col))
        return F.min(sort_key)[value_col].alias(field.name)

    unpivoted_df = df.select(
        *keys,
        (col(weight_col) if weight_col else lit(1)).alias("_times"),
        inline(
            array(*(build_value_struct(i, field) for i, field in enumerate(fields)))
        ),
    )
    # Keep the first column's nulls with zero weight, so an all-null key still gets an output row.
    weight = coalesce(*(when(isnotnull(c), col("_times")) for c in typed_nulls), lit(0))
    return (
        unpivoted_df.filter((weight > 0) | (col("_slot") == 0))
        .groupBy(*keys, "_slot", *typed_nulls)
        .agg(F.sum(weight).alias("_votes"))
        .groupBy(*keys)
        .agg(*(build_mode_expr(i, field) for i, field in enumerate(fields)))
    )


def collapse_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    how: str,
    weight_col: str | None = None,
    skip_mode_col: str | None = None,
) -> DataFrame:
    """Aggregate to one row per key, weighted by ``weight_col``, keeping non-key column order.

    ``how='mean'`` averages every column, including category codes. ``how='typed'`` averages
    fractional columns and takes the mode of all others.

    Computing modes is the expensive step. ``skip_mode_col`` flags rows that can bypass it: those
    whose non-null columns are null in every other row with the same key.
    """
    if how not in ("mean", "typed"):
        raise ValueError(f"unknown way to collapse {how!r}; choose mean or typed")
    cols = get_columns_by_type(df, exclude=[*keys, weight_col, skip_mode_col])
    supported = get_columns_by_type(df, NumericType if how == "mean" else AtomicType)
    if unsupported := [name for name in cols if name not in supported]:
        raise TypeError(f"cannot collapse {unsupported} with how={how!r}")

    if not cols:
        return df.select(*keys).distinct()
    mean_cols = get_columns_by_type(
        df, NumericType if how == "mean" else FractionalType
    )
    mode_cols = [name for name in cols if name not in mean_cols]
    # When a key's only value in a column bypasses the mode computation, min() recovers it.
    aggregated_df = df.groupBy(*keys).agg(
        *(
            (
                F.min(named(n)).alias(n)
                if n in mode_cols
                else _mean(df.schema[n], weight_col)
            )
            for n in cols
        )
    )
    if not mode_cols:
        return aggregated_df
    modes = group_mode(
        df.filter(~col(skip_mode_col)) if skip_mode_col else df,
        keys,
        mode_cols,
        weight_col,
    )
    modes = modes.select(*keys, struct(*map(named, mode_cols)).alias("_modes"))

    def build_output_expr(name: str) -> Column:
        if name not in mode_cols:
            return named(name)
        mode = col("_modes")[name]
        return (coalesce(mode, named(name)) if skip_mode_col else mode).alias(name)

    return aggregated_df.join(*prepare_null_safe_join(modes, keys), "left").select(
        *keys, *map(build_output_expr, cols)
    )
