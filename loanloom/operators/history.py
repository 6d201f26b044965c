"""Select the latest records from each key's history. Larger time offsets are more recent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, rank, struct

from loanloom.functions.values import named, nan_to_null
from loanloom.operators.hot_keys import SALT_COL, find_hot_keys, compute_row_salt
from loanloom.operators.joins import join_lookup_table, add_salt


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all rows at each key's maximum offset. Later ``order_by`` columns break ties.

    Null keys form one group, and null offsets rank last. If all of a key's latest rows have a null
    in ``order_by``, the key is dropped rather than falling back to older rows.

    Each task keeps only its local latest rows before the shuffle. A hot key could still have too
    many, so hot keys are first filtered to their maximum offset and then ranked per salt bucket.
    """
    offsets = [nan_to_null(df.schema[name]) for name in order_by]
    sort_key = struct(*offsets) if len(offsets) > 1 else offsets[0]
    candidates = df.filter(offsets[0].isNotNull())
    partition_cols = list(keys)
    hot_keys = find_hot_keys(candidates, keys, F.max(sort_key).alias("_latest"))
    if hot_keys is not None:
        candidates = add_salt(candidates, hot_keys, keys, compute_row_salt(candidates))
        partition_cols = [*keys, SALT_COL]
        candidates = candidates.filter(
            isnull("_latest") | (sort_key == F.col("_latest"))
        )

    newest_first = Window.partitionBy(*partition_cols).orderBy(
        *(offset.desc() for offset in offsets)
    )
    return (
        candidates.withColumn("_rank", rank().over(newest_first))
        .filter(F.col("_rank") == 1)
        .dropna(subset=list(order_by))
        .select(*map(named, df.columns))
    )


def with_key_max(df: DataFrame, key: str, col: str, output_col: str) -> DataFrame:
    """Add the per-key maximum of ``col`` as ``output_col``. Rows with a null key get null.

    Uses a join because every row is kept, so a window would send all of a hot key to one task.
    """
    return join_lookup_table(df, df.groupBy(key).agg(F.max(col).alias(output_col)), key)


def with_key_count(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the per-key row count as ``output_col``. Rows with a null key get null."""
    return join_lookup_table(df, df.groupBy(key).agg(count("*").alias(output_col)), key)
