"""DataFrame helpers shared by the operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    map_from_arrays,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

# Keeps a broadcast table within 64 MB for keys of up to 36 bytes.
MAX_BROADCAST_KEYS = 400_000


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().int}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand ``struct`` into top-level columns, overwriting columns of the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def filter_on_derived_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on columns that ``transform`` derives from ``text``, returning the original rows."""
    derived_df = transform(docs.select(F.struct("*").alias("row"), "text"))
    return derived_df.filter(condition).select("row.*")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan by ``doc_id`` if it has fewer partitions than the cluster has cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, "doc_id")
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a materialised key table and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the texts on the other side of the join.
    """
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def sample_per_class(df: DataFrame, label: str, counts: dict, limit: int) -> DataFrame:
    """Take a hash-based sample of at most ``limit`` distinct rows per class.

    ``counts`` maps each class to its row count. Rows are downsampled before the shuffle, so the
    window only ranks about ``limit`` rows per class.
    """
    fractions = map_from_arrays(
        lit(list(counts)), lit([limit / n for n in counts.values()])
    )
    sample_key = shiftrightunsigned(xxhash64(*df.columns), 11) / float(1 << 53)
    row_num = row_number().over(Window.partitionBy(label).orderBy(sample_key))
    sampled_df = df.filter(sample_key < fractions[col(label)]).distinct()
    return (
        sampled_df.withColumn("place", row_num)
        .filter(col("place") <= limit)
        .drop("place")
    )
