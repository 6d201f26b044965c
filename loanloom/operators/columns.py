"""Select, rename, sum and unpivot columns. None of these operations shuffle."""

import operator
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from loanloom.functions.values import named, nan_to_null


def get_columns_by_type(
    df: DataFrame,
    types: type | tuple[type, ...] = DataType,
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the column names with the given Spark types in schema order, omitting ``exclude``."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in exclude
    ]


def row_sum(df: DataFrame, cols: Sequence[str], output_col: str) -> DataFrame:
    """Replace ``cols`` with their row-wise sum, which is null if any input is null."""
    total = reduce(operator.add, map(named, cols))
    return df.select(
        *map(named, get_columns_by_type(df, exclude=cols)), total.alias(output_col)
    )


def suffix_columns(df: DataFrame, cols: Collection[str], suffix: str) -> DataFrame:
    """Append ``suffix`` to the column names in ``cols``, ignoring any that are not in ``df``."""
    names = [name + suffix if name in cols else name for name in df.columns]
    _require_unique_names(names)
    return df.toDF(*names)


def suffix_collisions(
    right: DataFrame,
    left_cols: Collection[str],
    keys: Collection[str],
    suffix: str = "_prev",
) -> DataFrame:
    """Prepare ``right`` for a join by suffixing non-key columns that collide with ``left_cols``."""
    reserved_names = set(left_cols) - set(keys)
    renamed_df = suffix_columns(right, reserved_names, suffix)
    _require_unique_names([*reserved_names, *renamed_df.columns])
    return renamed_df


def _require_unique_names(names: list[str]) -> None:
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"renaming would give two columns the same name: {duplicates}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def report_per_table(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, with a leading table_name column."""
    return union_all(
        report_fn(table).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


def to_long(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot all non-ID columns to (id_cols, feature, feature_value) rows. NaN becomes null."""
    values = [
        nan_to_null(f).cast("double").alias(f.name)
        for f in df.schema
        if f.name not in id_cols
    ]
    return df.select(*id_cols, *values).unpivot(
        list(id_cols), None, "feature", "feature_value"
    )
