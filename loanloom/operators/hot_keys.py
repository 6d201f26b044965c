"""Detect hot keys that have too many rows for one task, and salt them to reduce skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampType

from loanloom.functions.values import named
from loanloom.operators.columns import get_columns_by_type

# A key with more rows than this is hot, and is split into salt buckets of about this size.
HOT_KEY_ROWS_CONF = "spark.loanloom.hotKeyRows"
HOT_KEY_ROWS = 1_000_000
# Caps the broadcast list of hot keys. Any key beyond the cap holds less than 0.01% of the
# rows and is processed without salting.
MAX_HOT_KEYS = 10_000
# The probability of sampling fewer than half this many rows for a hot key is below 1e-14.
SAMPLED_ROWS_PER_HOT_KEY = 200

NUM_SALTS_COL = "_slices"
SALT_COL = "_salt"
# Floating-point sums can differ between task retries, so the salt excludes fractional types.
_EXACT_TYPES = (IntegralType, StringType, DateType, TimestampType)


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task should process for a single key."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(HOT_KEY_ROWS)))


def get_top_hot_keys(keys_df: DataFrame, order_by: Column) -> DataFrame | None:
    """Return the top ``MAX_HOT_KEYS`` rows with a broadcast hint, or None if the input is empty."""
    rows = keys_df.orderBy(order_by.desc()).take(MAX_HOT_KEYS)
    return (
        broadcast(keys_df.sparkSession.createDataFrame(rows, keys_df.schema))
        if rows
        else None
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame | None:
    """Return the hot keys with ``NUM_SALTS_COL`` and any ``extra_aggs``, marked for broadcast.

    Returns None if no key is hot. Candidates are identified from a small sample, which avoids
    shuffling the remaining keys. Their aggregates are then computed over all of their rows.
    """
    max_rows = get_max_rows_per_task(df.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / max_rows)
    sample_counts = (
        df.select(xxhash64(*keys).alias("_hash"))
        .sample(fraction, 0)
        .groupBy("_hash")
        .count()
    )
    candidates = get_top_hot_keys(
        sample_counts.filter(col("count") > fraction * max_rows / 2), col("count")
    )
    if candidates is None:
        return None
    key_stats = (
        df.join(candidates, xxhash64(*keys) == col("_hash"), "left_semi")
        .groupBy(*keys)
        .agg(ceil(count("*") / max_rows).cast("int").alias(NUM_SALTS_COL), *extra_aggs)
    )
    return get_top_hot_keys(
        key_stats.filter(col(NUM_SALTS_COL) > 1), col(NUM_SALTS_COL)
    )


def compute_row_salt(df: DataFrame) -> Column:
    """Build the salt expression to use after joining ``df`` to the hot keys. Other keys get 0.

    The salt combines a row hash, which spreads rows within an input partition, with the partition
    ID, which spreads identical rows from different partitions. Both are stable across task retries.
    """
    row_hash = F.hash(lit(0), *map(named, get_columns_by_type(df, _EXACT_TYPES))).cast(
        "long"
    )
    salt = pmod(row_hash + spark_partition_id(), NUM_SALTS_COL)
    return when(isnotnull(NUM_SALTS_COL), salt.cast("int")).otherwise(0)


def explode_salts() -> Column:
    """Replicate each row once per salt value of its key. Requires a prior join to the hot keys."""
    return explode(sequence(lit(0), coalesce(NUM_SALTS_COL, lit(1)) - 1))
