from collections import Counter
from math import isnan, nan

import pytest
from pyspark.sql.functions import col, lit, when

from loanloom.operators.profile import (
    compute_column_stats,
    null_profile,
    prune_null_columns,
)
from loanloom.operators.sketches import approx_category_counts, approx_modes
from loanloom.queries import profiling
from tests.comparing import assert_rows, connect_duckdb


def test_drops_column_with_exactly_one_percent_missing(table):
    rows = [(0, 0, 0, 0.0, 0)] * 198 + [
        (0, None, None, nan, None),
        (0, 0, None, None, None),
    ]
    df = table("full int, one int, two int, mixed double, key int", rows)
    assert prune_null_columns(df, keep=["key"]).columns == ["full", "one", "key"]


def test_null_threshold_comparison_avoids_rounding_error(table):
    # In floating point, 0.07 * 100 is slightly greater than 7.
    df = table("id int, x int", [(0, None)] * 7 + [(0, 0)] * 93)
    assert prune_null_columns(df, threshold=0.07).columns == ["id"]


def test_empty_table_columns_are_retained_and_profiled(table):
    empty_df = table("n int, x double, s string", [])
    assert prune_null_columns(empty_df).columns == empty_df.columns
    assert_rows(
        null_profile(empty_df), [(name, 0, 0, None) for name in empty_df.columns]
    )
    assert_rows(
        compute_column_stats(empty_df, ["n", "x"]),
        [(name, 0, None, None, None) for name in "nx"],
    )
    assert_rows(
        approx_modes(empty_df, ["n", "x"]), [(name, 0, None, 0) for name in "nx"]
    )
    assert_rows(approx_category_counts(empty_df), [("s", 0, 0)])


def test_column_stats_ignore_missing_values_and_pick_smallest_mode(table):
    df = table(
        "n int, x double",
        [(3, nan), (3, 1.0), (1, None), (1, 2.0)] + [(None, None)] * 3,
    )
    assert_rows(
        compute_column_stats(df, ["n", "x"]),
        [("n", 4, 1, 2.0, 3.0), ("x", 2, None, 1.5, 2.0)],
    )


def test_approx_category_counts_handle_high_cardinality(spark):
    df = spark.range(300_000, numPartitions=7).select(
        (col("id") % 120_000).cast("string").alias("many"),
        lit("").alias("blank"),
        lit(None).cast("string").alias("none"),
    )
    results = {row.column_name: row for row in approx_category_counts(df).collect()}
    assert results["many"].n_categories == pytest.approx(120_000, rel=0.05)
    assert results["blank"][1:] == (300_000, 1)
    assert results["none"][1:] == (0, 0)


def test_approx_modes_stay_within_error_bound_when_sketch_overflows(spark):
    num_rows, relative_error = 400_000, 1e-3
    row_id = col("id")
    df = spark.range(num_rows, numPartitions=7).select(
        when(row_id % 500 == 0, -1).when(row_id % 2 == 0, row_id).alias("peaked"),
        row_id.alias("flat"),
    )
    results = {
        row.column_name: row
        for row in approx_modes(df, df.columns, relative_error).collect()
    }
    assert (results["peaked"].n_values, results["peaked"].mode_value) == (
        num_rows // 2,
        -1,
    )
    assert (
        abs(results["peaked"].mode_count - num_rows // 500)
        <= relative_error * num_rows // 2
    )
    assert results["flat"].mode_value in range(num_rows)
    assert abs(results["flat"].mode_count - 1) <= relative_error * num_rows


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_category_counts_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    results = profiling.approx_category_counts(spark, data_dir).collect()
    assert len(results) == 22
    with connect_duckdb(data_dir) as conn:
        for table_name, column, n_values, estimate in results:
            query = (
                f"SELECT count({column}), count(DISTINCT {column}) FROM {table_name}"
            )
            ((non_null_count, distinct_count),) = conn.sql(query).fetchall()
            assert n_values == non_null_count
            assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_modes_are_close_to_exact_modes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    results = profiling.approx_column_modes(spark, data_dir).collect()
    assert len(results) == 6
    with connect_duckdb(data_dir) as conn:
        for column, n_values, mode, estimate in results:
            rows = conn.sql(f"SELECT {column} FROM installment_payments").fetchall()
            counts = Counter(
                value for (value,) in rows if value is not None and not isnan(value)
            )
            error_bound = 1e-4 * n_values
            assert n_values == counts.total()
            assert counts[mode] >= max(1, max(counts.values()) - error_bound)
            assert abs(estimate - counts[mode]) <= error_bound
