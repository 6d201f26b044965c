"""Data profiling and join coverage queries for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from loanloom.operators import collapse, joins, profile, sketches
from loanloom.operators.columns import get_columns_by_type, report_per_table, union_all
from loanloom.plans.lender import (
    ID_COLUMNS,
    LABEL_COL,
    TABLE_RELATIONSHIPS,
    LOAN_ID,
    STRUCTURAL_COLUMNS,
)
from loanloom.queries.shared_sql import unpivot_tables, mode
from loanloom.sources.reports import create_report_df
from loanloom.sources.scratch import scratch_folder, write_table
from loanloom.sources.tables import (
    FEATURE_SOURCE_TABLES,
    LENDER_TABLES,
    read_table,
    read_tables,
)
from loanloom.threads import run_in_parallel


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and fraction of null or NaN values per column of the seven input tables."""
    return report_per_table(read_tables(spark, data_dir), profile.null_profile)


NULL_PROFILE_SQL = f"""
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(text) AS n_nulls,
       n_nulls / n_rows AS null_fraction
FROM {unpivot_tables(LENDER_TABLES)}
GROUP BY table_name, column_name"""


def prune_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each table without feature columns that are at least 1% missing, and report them."""
    tables = read_tables(spark, data_dir, FEATURE_SOURCE_TABLES)
    output_dir = scratch_folder(spark, "pruned")

    def prune_table(name: str) -> dict:
        pruned_df = profile.prune_null_columns(tables[name], keep=STRUCTURAL_COLUMNS)
        return {
            "table_name": name,
            "n_rows": write_table(pruned_df, f"{output_dir}/{name}.parquet").count(),
            "kept_columns": ",".join(pruned_df.columns),
            "dropped_columns": ",".join(
                get_columns_by_type(tables[name], exclude=pruned_df.columns)
            ),
        }

    schema = (
        "table_name string, n_rows bigint, kept_columns string, dropped_columns string"
    )
    return create_report_df(spark, run_in_parallel(spark, prune_table, tables), schema)


PRUNED_COLUMNS_SQL = f"""
SELECT table_name, max(n) AS n_rows,
       string_agg(column_name, ',' ORDER BY position) FILTER (stays) AS kept_columns,
       coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (NOT stays), '')
           AS dropped_columns
FROM (SELECT table_name, column_name, position, count(*) AS n,
             column_name IN {STRUCTURAL_COLUMNS} OR 100 * (n - count(text)) < n AS stays
      FROM {unpivot_tables(FEATURE_SOURCE_TABLES)}
      GROUP BY table_name, column_name, position)
GROUP BY table_name"""


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode, mean and maximum of each numeric feature in the seven input tables."""
    stats_df = report_per_table(
        read_tables(spark, data_dir),
        lambda df: profile.compute_column_stats(
            df, get_columns_by_type(df, NumericType, [*ID_COLUMNS, LABEL_COL])
        ),
    )
    return stats_df.withColumn("mode_value", col("mode_value").cast("int"))


COLUMN_STATS_SQL = f"""
SELECT table_name, column_name, count(value) AS n_values,
       ({mode("value")} FILTER (column_type = 'INTEGER'))::INTEGER AS mode_value,
       avg(value) AS mean_value, max(value) AS max_value
FROM (SELECT *, try_cast(text AS DOUBLE) AS value FROM {unpivot_tables(LENDER_TABLES)})
WHERE column_type IN ('INTEGER', 'DOUBLE') AND column_name <> 'target'
GROUP BY table_name, column_name"""


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched parents, orphan rows, null keys and max rows per key by relationship."""
    tables = read_tables(spark, data_dir)
    report_df = union_all(
        joins.compute_join_coverage(
            tables[parent], {name: tables[name] for name in children}, join_key
        ).select(lit(parent).alias("parent_table"), "*")
        for parent, (join_key, children) in TABLE_RELATIONSHIPS.items()
    )
    return report_df.select(
        "child_table", *get_columns_by_type(report_df, exclude=["child_table"])
    )


LINK_COVERAGE_SQL = "\nUNION ALL".join(
    f"""
SELECT '{child}' AS child_table, '{parent}' AS parent_table,
       (SELECT count(DISTINCT {join_key}) FROM {parent}) AS parent_keys,
       (SELECT count(*) FROM (SELECT {join_key} FROM {parent} EXCEPT SELECT {join_key} FROM {child}))
           AS childless_keys,
       count(*) AS child_rows, count(*) - count({join_key}) AS null_key_rows,
       (SELECT count({join_key}) FROM {child} ANTI JOIN {parent} USING ({join_key})) AS orphan_rows,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({join_key}) AS n FROM {child} GROUP BY {join_key}))
           AS max_rows_per_key
FROM {child}"""
    for parent, (join_key, children) in TABLE_RELATIONSHIPS.items()
    for child in children
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instalments with multiple payment rows. One distinct row indicates exact duplicates."""
    payments_df = read_table(spark, data_dir, "installment_payments")
    key_cols = [LOAN_ID, "num_instalment_version", "num_instalment_number"]
    return collapse.find_duplicate_keys(payments_df, key_cols)


DUPLICATE_KEYS_SQL = """
SELECT sk_id_prev, num_instalment_version, num_instalment_number,
       count(*) AS n_rows, count(DISTINCT payment) AS n_distinct_rows
FROM installment_payments AS payment
GROUP BY ALL HAVING count(*) > 1"""


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column, for sizing encoding dictionaries."""
    tables = read_tables(spark, data_dir, FEATURE_SOURCE_TABLES)
    return report_per_table(tables, sketches.approx_category_counts)


def approx_column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate mode of each non-ID payment column, including amounts."""
    payments_df = read_table(spark, data_dir, "installment_payments")
    return sketches.approx_modes(
        payments_df, get_columns_by_type(payments_df, exclude=ID_COLUMNS)
    )
