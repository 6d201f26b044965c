"""Aggregation of a child table and its detail tables to one row per parent."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    count,
    isnull,
    lit,
)

from loanloom.functions.values import named
from loanloom.operators.collapse import collapse_duplicates
from loanloom.operators.columns import get_columns_by_type, union_all
from loanloom.operators.hot_keys import (
    NUM_SALTS_COL,
    get_top_hot_keys,
    get_max_rows_per_task,
)
from loanloom.operators.joins import salted_join, prepare_null_safe_join
from loanloom.sources.scratch import materialize
from loanloom.threads import run_in_parallel


def rollup_child(
    child_df: DataFrame, detail_dfs: Sequence[DataFrame], key: str, link: str, how: str
) -> DataFrame:
    """Aggregate by ``key`` the left join of ``child_df`` with all ``detail_dfs`` on ``link``.

    The join key ``link`` uniquely identifies a child row, apart from exact duplicates, and is
    dropped from the result. See ``collapse_duplicates`` for ``how``.

    A child with p rows in one detail table and c in another fans out to p * c joined rows, too
    many to build for a hot key. Instead, each input row appears once, weighted by the number of
    joined rows it would contribute to. This gives the same means and modes in linear time.
    """
    weighted_df = build_weighted_rows(child_df, detail_dfs, key, link)
    return collapse_duplicates(weighted_df, [key], how, "_weight", "_unrivalled")


def build_weighted_rows(
    child_df: DataFrame, detail_dfs: Sequence[DataFrame], key: str, link: str
) -> DataFrame:
    """Union the rows of ``child_df`` and their matching detail rows, each with its parent ``key``.

    ``_weight`` is the number of joined rows that a row contributes to. ``_unrivalled`` is true
    when the row is the only one for its key in its source table. Joins are salted for hot keys.
    """
    column_names = [
        name
        for df in (child_df, *detail_dfs)
        for name in get_columns_by_type(df, exclude=[link])
    ]
    if len(set(column_names)) < len(column_names):
        raise ValueError(
            f"the tables may share no column but {link}: {sorted(column_names)}"
        )

    distinct_df = child_df.groupBy(*map(named, child_df.columns)).agg(
        count("*").alias("_copies")
    )
    distinct_df, *detail_dfs = run_in_parallel(
        child_df.sparkSession, materialize, [distinct_df, *detail_dfs]
    )
    details_by_count_col = {
        f"_size_{index}": detail_df for index, detail_df in enumerate(detail_dfs)
    }
    weighted_df = materialize(
        _add_join_weights(distinct_df, details_by_count_col, key, link)
    )

    output_dfs = [weighted_df.drop(*details_by_count_col)]
    hot_keys_df = _find_hot_join_keys(weighted_df, list(details_by_count_col), link)
    for count_col, detail_df in details_by_count_col.items():
        detail_weights_df = weighted_df.filter(col(count_col).isNotNull()).select(
            key,
            link,
            (col("_weight") / col(count_col)).alias("_weight"),
            (col("_unrivalled") & (col(count_col) == 1)).alias("_unrivalled"),
        )
        output_dfs.append(salted_join(detail_df, detail_weights_df, link, hot_keys_df))
    return union_all(output_dfs).drop(link)


def _find_hot_join_keys(
    weighted_df: DataFrame, count_cols: Sequence[str], link: str
) -> DataFrame | None:
    """Return the top join keys whose precomputed detail counts exceed the task limit, or None."""
    max_rows_per_task = get_max_rows_per_task(weighted_df.sparkSession)
    max_detail_count = array_max(array(lit(0), *count_cols))
    skewed_df = weighted_df.filter(max_detail_count > max_rows_per_task)
    if skewed_df.isEmpty():
        return None
    num_salts = (
        ceil(max_detail_count / max_rows_per_task).cast("int").alias(NUM_SALTS_COL)
    )
    return get_top_hot_keys(
        skewed_df.select(link, num_salts).distinct(), col(NUM_SALTS_COL)
    )


def _add_join_weights(
    child_df: DataFrame, details_by_count_col: dict[str, DataFrame], key: str, link: str
) -> DataFrame:
    """Add each child's row count per detail table, the resulting join fan-out, and a flag for
    whether it is the only child with its parent key."""
    multi_child_keys_df = (
        child_df.groupBy(key).agg(count("*").alias("_siblings")).filter("_siblings > 1")
    )
    with_counts_df = child_df.join(
        *prepare_null_safe_join(multi_child_keys_df, [key]), "left"
    )
    for count_col, detail_df in details_by_count_col.items():
        with_counts_df = with_counts_df.join(
            detail_df.groupBy(link).agg(count("*").alias(count_col)), link, "left"
        )
    fanout_factors = (coalesce(count_col, lit(1)) for count_col in details_by_count_col)
    return with_counts_df.select(
        *map(named, get_columns_by_type(child_df, exclude=["_copies"])),
        *details_by_count_col,
        math.prod(fanout_factors, start=col("_copies").cast("double")).alias("_weight"),
        isnull("_siblings").alias("_unrivalled"),
    )
