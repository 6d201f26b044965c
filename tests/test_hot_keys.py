"""Test that a hot key with a third of the rows is split across tasks without losing rows."""

import pytest
from pyspark.sql.functions import col, count, floor, least, lit, md5, when

from loanloom.operators.collapse import (
    collapse_duplicates,
    group_mode,
    split_duplicated,
)
from loanloom.operators.encode import index_strings
from loanloom.operators.history import latest_per_key, with_key_max
from loanloom.operators.hot_keys import find_hot_keys
from loanloom.operators.impute import ColumnRoles, impute_by_role
from loanloom.operators.joins import (
    join_child_tables,
    join_child_table,
    join_lookup_table,
    null_safe_semi_join,
)
from loanloom.operators.profile import prune_null_columns
from loanloom.operators.rollup import rollup_child, build_weighted_rows
from tests.comparing import assert_rows

NUM_ROWS = 120_000
NUM_HOT_ROWS = NUM_ROWS // 3


@pytest.fixture(autouse=True)
def cluster_in_miniature(configure):
    """Scale down size thresholds so Spark plans the test data as it would a large table."""
    configure(
        {
            "spark.sql.shuffle.partitions": 24,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
            "spark.loanloom.hotKeyRows": 5000,
        }
    )


def make_skewed_df(spark, hot_key=0):
    row_id = col("id")
    key = when(row_id % 3 == 0, lit(hot_key).cast("bigint")).otherwise(row_id % 3000)
    return spark.range(NUM_ROWS, numPartitions=12).select(
        key.alias("k"), lit(-1).alias("t"), md5(row_id.cast("string")).alias("payload")
    )


def assert_no_partition_skew(df, expected_count):
    partition_sizes = [len(partition) for partition in df.rdd.glom().collect()]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) < NUM_HOT_ROWS / 2


def test_latest_per_key_avoids_skew_on_ties(spark):
    assert_no_partition_skew(
        latest_per_key(make_skewed_df(spark), ["k"], ["t"]), NUM_ROWS
    )


def test_latest_per_key_filters_before_single_shuffle(spark):
    plan = (
        latest_per_key(make_skewed_df(spark), ["k"], ["t"])
        ._jdf.queryExecution()
        .executedPlan()
    )
    _, before_shuffle = plan.toString().split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in before_shuffle


def test_latest_per_key_drops_older_hot_key_rows_across_partitions(spark):
    month = floor(col("id") / 1000)
    update = when(col("id") % 2 == 0, col("id") % 10)
    ordered_df = spark.range(NUM_ROWS, numPartitions=12).withColumns(
        {"k": lit(0), "t": month}
    )
    latest_df = latest_per_key(ordered_df.withColumn("u", update), ["k"], ["t", "u"])
    assert_rows(
        latest_df.select("id"),
        [(row_id,) for row_id in range(NUM_ROWS - 992, NUM_ROWS, 10)],
    )


def test_semi_join_and_split_duplicated_avoid_skew(spark):
    df = make_skewed_df(spark)
    assert_no_partition_skew(null_safe_semi_join(df, df, ["k"]), NUM_ROWS)
    assert_no_partition_skew(split_duplicated(df, ["k"])[0], NUM_ROWS)


def test_with_key_max_avoids_skew(spark):
    assert_no_partition_skew(
        with_key_max(make_skewed_df(spark), "k", "t", "latest"), NUM_ROWS
    )


def test_lookup_join_avoids_skew_on_null_keys(spark):
    lookup_df = spark.range(3000).select(
        col("id").alias("k"), lit("known").alias("name")
    )
    joined_df = join_lookup_table(make_skewed_df(spark, hot_key=None), lookup_df, "k")
    assert_no_partition_skew(joined_df, NUM_ROWS)
    assert joined_df.filter("name IS NULL").count() == NUM_HOT_ROWS


def test_child_join_avoids_skew_on_identical_rows(spark):
    parent_df = spark.range(3000).toDF("k")
    num_unmatched = len(range(3, 3000, 3))
    assert_no_partition_skew(
        join_child_table(parent_df, make_skewed_df(spark).drop("payload"), "k"),
        NUM_ROWS + num_unmatched,
    )


def test_lookup_join_avoids_skew_on_single_partition_input(spark):
    df = make_skewed_df(spark).coalesce(1)
    assert_no_partition_skew(
        join_lookup_table(df, spark.range(3000).toDF("k"), "k"), NUM_ROWS
    )


def test_empty_salt_buckets_add_no_rows(spark):
    child_df = make_skewed_df(spark).drop("payload").coalesce(1)
    assert (
        join_child_table(spark.range(1).toDF("k"), child_df, "k").count()
        == NUM_HOT_ROWS
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 10 << 20])
@pytest.mark.parametrize("sizes", [(400, 300), (NUM_HOT_ROWS, 3), (NUM_HOT_ROWS, 0)])
def test_join_fan_out_from_single_parent_avoids_skew(
    spark, configure, sizes, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    child_dfs = [
        spark.range(size, numPartitions=1).select(lit(0).alias("k"), lit(1).alias(name))
        for name, size in zip("ab", sizes)
    ]
    assert_no_partition_skew(
        join_child_tables(spark.range(2).toDF("k"), child_dfs, "k"),
        1 + sizes[0] * max(sizes[1], 1),
    )


def test_salted_multiway_join_matches_plain_left_joins(spark, table, configure):
    configure({"spark.loanloom.hotKeyRows": 10})
    parent_df = table("k long", [0, 0, 1, 2, 3, 4, None])
    a, b, c = (
        spark.range(size).select(
            (col("id") % num_keys).alias("k"), (col("id") % 7).alias(name)
        )
        for name, size, num_keys in [("a", 40, 4), ("b", 20, 3), ("c", 3, 2)]
    )
    expected_df = (
        parent_df.join(a, "k", "left").join(b, "k", "left").join(c, "k", "left")
    )
    assert_rows(join_child_tables(parent_df, [a, b, c], "k"), expected_df.collect())


def test_find_hot_keys_aggregates_all_rows_per_key(spark):
    assert_rows(
        find_hot_keys(make_skewed_df(spark), ["k"], count("*")), [(0, 8, NUM_HOT_ROWS)]
    )
    assert find_hot_keys(make_skewed_df(spark), ["payload"]) is None


def test_rollup_avoids_join_explosion_on_hot_key(spark, table):
    # Materializing the join would produce 3 * 120,000 * 120,000 rows.
    child_df = table("k int, link int, own int", [(7, 1, 5)] * 3 + [(7, 2, 4)])
    base_df = spark.range(NUM_ROWS).withColumn("link", lit(1))
    detail_dfs = [
        base_df.select("link", col("id").cast("double").alias("x")),
        base_df.select("link", least("id", lit(NUM_ROWS - 2)).alias("n")),
    ]
    rollup_df = rollup_child(child_df, detail_dfs, "k", "link", "typed")
    assert_rows(rollup_df, [(7, 5, (NUM_ROWS - 1) / 2, NUM_ROWS - 2)])


def test_weighted_rows_avoid_skew_without_aqe_skew_join(spark, table, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": False})
    child_df = table("parent int, k long", [(7, 0), (8, 0)])
    weighted_df = build_weighted_rows(child_df, [make_skewed_df(spark)], "parent", "k")
    assert_no_partition_skew(weighted_df.filter("parent = 7"), 1 + NUM_HOT_ROWS)
    total_weights_df = weighted_df.groupBy("parent").sum("_weight")
    assert_rows(total_weights_df, [(7, 2.0 * NUM_HOT_ROWS), (8, 2.0 * NUM_HOT_ROWS)])


def test_group_mode_uses_two_shuffles(spark):
    plan = (
        group_mode(make_skewed_df(spark), ["k"], ["t", "payload"])
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("Exchange hashpartitioning") == 2


def test_collapse_does_not_buffer_groups_in_memory(spark):
    plan = (
        collapse_duplicates(make_skewed_df(spark), ["k"], "typed")
        ._jdf.queryExecution()
        .toString()
    )
    assert "partial_sum" in plan
    assert not any(
        operator in plan for operator in ("Window", "ObjectHashAggregate", "Python")
    )


def test_cleaning_job_count_does_not_grow_with_column_count(spark):
    def count_jobs(width: int) -> int:
        value = col("id") % 5
        dtypes = ("int", "double", "string")
        columns = [
            value.cast(dtype).alias(f"{dtype}_{n}")
            for dtype in dtypes
            for n in range(width)
        ]
        spark.sparkContext.setJobGroup(f"width-{width}", "cleaning")
        encoded_df, _ = index_strings(
            prune_null_columns(spark.range(100).select(columns))
        )
        impute_by_role(encoded_df, ColumnRoles())
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"width-{width}")
        )

    assert 0 < count_jobs(12) <= count_jobs(2)
