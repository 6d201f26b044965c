"""Skew-tolerant joins between parent and child tables.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
and never splits the right side of a left join. The semi and anti joins are written so AQE can split
them. ``join_lookup_table``, ``join_child_table`` and ``join_child_tables`` salt hot keys instead.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from loanloom.operators.columns import union_all
from loanloom.operators.hot_keys import (
    SALT_COL,
    NUM_SALTS_COL,
    explode_salts,
    find_hot_keys,
    get_top_hot_keys,
    compute_row_salt,
    get_max_rows_per_task,
)
from loanloom.sources.scratch import materialize


def prepare_null_safe_join(
    right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return the right side and join condition for a null-safe join on ``keys``.

    The right side's keys are renamed to avoid ambiguous columns in self-joins. A null-safe
    condition forces a new shuffle on both sides, which lets AQE split a hot key even when the
    right side is already aggregated by the same keys.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return right.withColumnsRenamed(key_aliases), condition


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose keys exist in ``right``, using null-safe equality."""
    return left.join(
        *prepare_null_safe_join(right.select(*keys).distinct(), keys), "left_semi"
    )


def anti_join_children(
    parent: DataFrame, children: Iterable[DataFrame], key: str
) -> DataFrame:
    """Return the parent rows with no matching key in any child table."""
    child_keys = union_all(child.select(key) for child in children).distinct()
    return parent.join(child_keys, key, "left_anti")


def add_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    """Add the ``find_hot_keys`` aggregates (null for non-hot keys) and the ``salt`` column."""
    joined_df = df.join(*prepare_null_safe_join(hot_keys, keys), "left")
    return joined_df.select(df["*"], *hot_keys.drop(*keys).columns).withColumn(
        SALT_COL, salt
    )


def join_lookup_table(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join ``lookup_df`` (one row per key) to ``df``, salting any hot keys in ``df``."""
    return salted_join(df, lookup_df, key, find_hot_keys(df, [key]), "left")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join, splitting each hot key in ``left`` into ``NUM_SALTS_COL`` buckets."""
    if hot_keys is None:
        return left.join(right, key, how)
    salted_df = add_salt(left, hot_keys, [key], compute_row_salt(left)).drop(
        NUM_SALTS_COL
    )
    replicated_df = add_salt(right, hot_keys, [key], explode_salts())
    return salted_df.join(replicated_df, [key, SALT_COL], how).drop(
        SALT_COL, NUM_SALTS_COL
    )


def join_child_table(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Left-join ``child`` to ``parent``, salting any hot keys in ``child``."""
    child = child.filter(col(key).isNotNull())
    hot_keys = find_hot_keys(child, [key])
    if hot_keys is None:
        return parent.join(child, key, "left")
    salted_df = add_salt(child, hot_keys, [key], compute_row_salt(child)).drop(
        NUM_SALTS_COL
    )
    # A hot key always has child rows, so an empty salt bucket must not produce an unmatched row.
    return (
        add_salt(parent, hot_keys, [key], explode_salts())
        .join(salted_df.withColumn("_matched", lit(True)), [key, SALT_COL], "left")
        .filter(isnull(NUM_SALTS_COL) | col("_matched"))
        .drop(SALT_COL, NUM_SALTS_COL, "_matched")
    )


def join_child_tables(
    parent: DataFrame, children: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left-join several child tables, producing the Cartesian product of each parent's child rows.

    A key is hot if that product is too large. Its rows in each child table are then bucketed,
    and each combination of buckets forms one cell of a salt grid, joined by a separate task.

    To aggregate such a join, use ``rollup_child``, which avoids building the Cartesian product.
    """
    children = [child.filter(col(key).isNotNull()) for child in children]
    salt_grids = _compute_salt_grids(children, key) if children else None
    if salt_grids is None:
        return reduce(lambda acc, child: acc.join(child, key, "left"), children, parent)

    num_buckets = [
        greatest(col("_grid")[axis], lit(1)) for axis in range(len(children))
    ]
    all_salts = sequence(lit(0), math.prod(num_buckets) - 1)
    # Without repartitioning, small child tables would be broadcast to the parent row's single task.
    num_partitions = int(parent.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined_df = add_salt(parent, salt_grids, [key], explode(all_salts)).repartition(
        num_partitions, key, SALT_COL
    )
    for axis, child in enumerate(children):
        # Materialize first so row IDs are stable across task retries.
        child_with_ids = materialize(child).withColumn(
            "_row", monotonically_increasing_id()
        )
        bucket, stride = col("_row") % num_buckets[axis], math.prod(num_buckets[:axis])
        row_salts = F.filter(
            all_salts, lambda salt: floor(salt / stride) % num_buckets[axis] == bucket
        )
        salted_df = add_salt(
            child_with_ids, salt_grids, [key], explode(row_salts)
        ).drop("_grid")
        # Drop empty grid cells so they aren't mistaken for a parent with no child rows.
        keep_row = (num_buckets[axis] == 1) | isnotnull("_row")
        joined_df = (
            joined_df.join(salted_df, [key, SALT_COL], "left")
            .filter(keep_row)
            .drop("_row")
        )
    return joined_df.drop(SALT_COL, "_grid")


def _compute_salt_grids(children: Sequence[DataFrame], key: str) -> DataFrame | None:
    """Return keys whose join output is too large for one task, with a bucket count per child."""
    max_rows = get_max_rows_per_task(children[0].sparkSession)
    axes = range(len(children))
    key_counts = (
        union_all(children[axis].select(key, lit(axis).alias("axis")) for axis in axes)
        .groupBy(key)
        .agg(*(count_if(col("axis") == axis).alias(f"_{axis}") for axis in axes))
    )
    row_counts = [greatest(col(f"_{axis}"), lit(1.0)) for axis in axes]
    join_size = math.prod(row_counts)
    exponent = 1 - math.log(max_rows) / log(join_size)
    grid = array(*(ceil(count**exponent).cast("int") for count in row_counts)).alias(
        "_grid"
    )
    return get_top_hot_keys(
        key_counts.filter(join_size > max_rows).select(key, grid), array_max("_grid")
    )


def compute_join_coverage(
    parent: DataFrame, children: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Report join key coverage between the parent and its children, with one row per child_table.

    The metrics are parent_keys, childless_keys, child_rows, null_key_rows, orphan_rows and
    max_rows_per_key. All tables are counted by key in one aggregation, so no join is needed.
    """
    tables = [parent, *children.values()]
    key_counts = (
        union_all(t.select(key, lit(i).alias("slot")) for i, t in enumerate(tables))
        .groupBy(key)
        .agg(
            *(count_if(col("slot") == n).alias(f"rows_{n}") for n in range(len(tables)))
        )
    )
    has_key = col(key).isNotNull()
    in_parent = has_key & (col("rows_0") > 0)

    def build_coverage_struct(name: str, row_count: Column) -> Column:
        metrics = {
            "parent_keys": count_if(in_parent),
            "childless_keys": count_if(in_parent & (row_count == 0)),
            "child_rows": F.sum(row_count),
            "null_key_rows": F.sum(when(~has_key, row_count)),
            "orphan_rows": F.sum(when(has_key & ~in_parent, row_count)),
            "max_rows_per_key": F.max(when(has_key, row_count)),
        }
        return struct(
            lit(name).alias("child_table"),
            *(
                coalesce(value, lit(0)).alias(metric)
                for metric, value in metrics.items()
            ),
        )

    structs = [
        build_coverage_struct(name, col(f"rows_{n}"))
        for n, name in enumerate(children, start=1)
    ]
    return key_counts.agg(array(*structs).alias("links")).select(inline("links"))
