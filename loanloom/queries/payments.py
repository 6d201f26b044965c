"""Queries for late or underpaid installments and payment file ingestion."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.payments import is_late, is_short, is_missed_payment
from loanloom.operators.columns import union_all
from loanloom.operators.raw_lines import infer_column_types
from loanloom.plans.lender import APPLICANT_ID
from loanloom.plans.payments import (
    PAYMENT_SCHEMA,
    ingest_payment_lines,
    summarize_latest_loans,
    count_missed_payments_per_loan,
    summarize_payment_history,
)
from loanloom.queries import shared_sql as sql
from loanloom.sources.scratch import scratch_folder
from loanloom.sources.tables import read_table, read_tables

PAYMENT_HISTORY_TABLES = ("applications", "prior_applications", "installment_payments")


def missed_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late or underpaid installments, with a flag for each reason."""
    return (
        read_table(spark, data_dir, "installment_payments")
        .filter(is_missed_payment())
        .drop(APPLICANT_ID, "num_instalment_version")
        .withColumns(
            {"is_late": is_late().cast("int"), "is_short": is_short().cast("int")}
        )
    )


MISSED_PAYMENT_ROWS_SQL = f"""
SELECT * EXCLUDE (sk_id_curr, num_instalment_version),
       {sql.IS_LATE}::INTEGER AS is_late, {sql.IS_UNDERPAID}::INTEGER AS is_short
FROM installment_payments WHERE is_late + is_short > 0"""


def missed_payment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late or underpaid installments for each prior loan."""
    return count_missed_payments_per_loan(
        read_table(spark, data_dir, "installment_payments")
    )


MISSED_PAYMENT_COUNT_SQL = f"""
SELECT sk_id_prev, {sql.COUNT_MISSED}::INTEGER AS num_missed_payments
FROM installment_payments GROUP BY sk_id_prev"""


def latest_loan_missed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount and missed payment count of each applicant's latest prior application."""
    return summarize_latest_loans(
        *read_tables(spark, data_dir, PAYMENT_HISTORY_TABLES).values()
    )


LATEST_LOAN_SUMMARY_SQL = f"""
SELECT sk_id_curr, count(sk_id_prev) AS n_latest,
       coalesce(avg({sql.known("loan.amt_credit")}), 0) AS amt_credit_prev,
       coalesce({sql.mode("num_missed_payments")}, 0) AS num_missed_payments
FROM applications
LEFT JOIN {sql.latest("prior_applications", "sk_id_curr", "days_decision")} AS loan
    USING (sk_id_curr)
LEFT JOIN ({MISSED_PAYMENT_COUNT_SQL}) USING (sk_id_prev)
GROUP BY sk_id_curr"""


def applicant_payment_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each applicant's total and missed payments across all their prior loans."""
    return summarize_payment_history(
        *read_tables(spark, data_dir, PAYMENT_HISTORY_TABLES).values()
    )


PAYMENT_RECORD_SQL = f"""
SELECT a.sk_id_curr, count(DISTINCT loan.sk_id_prev) AS n_prior,
       count(DISTINCT payment.sk_id_prev) AS n_paying_loans,
       count(payment.sk_id_prev) AS n_payments, {sql.COUNT_MISSED} AS n_missed,
       n_missed / nullif(n_payments, 0) AS missed_share
FROM applications AS a
LEFT JOIN prior_applications AS loan ON loan.sk_id_curr = a.sk_id_curr
LEFT JOIN installment_payments AS payment ON payment.sk_id_prev = loan.sk_id_prev
GROUP BY a.sk_id_curr"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each payment file to detect schema drift."""
    lines = read_table(spark, data_dir, "payment_file_lines")
    return infer_column_types(lines, PAYMENT_SCHEMA.names, by=["file_name"])


INFERRED_TYPES_SQL = f"""
SELECT file_name, column_name,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN count(field) = count_if({sql.is_valid_number("field", "INTEGER")}) THEN 'int'
            WHEN count(field) = count_if({sql.is_valid_number("field", "BIGINT")}) THEN 'bigint'
            WHEN count(field) = count_if({sql.is_valid_number("field", "DOUBLE")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(field) AS n_values, count(*) - count(field) AS n_empty
FROM (SELECT file_name, unnest({list(sql.PAYMENT_TYPES)}) AS column_name,
             nullif(unnest(string_split(line_text, ',')), '') AS field
      FROM payment_file_lines
      WHERE NOT {sql.IS_EMPTY_OR_HEADER} AND len(string_split(line_text, ',')) = 8)
GROUP BY file_name, column_name"""


def payment_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payment lines into typed and quarantine tables, and return them with their status."""
    lines = read_table(spark, data_dir, "payment_file_lines")
    output_dfs = ingest_payment_lines(lines, scratch_folder(spark, "payments"))
    return union_all(output_dfs).select(
        "line_id", "file_name", "line_status", *PAYMENT_SCHEMA.names
    )


INGESTED_LINES_SQL = (
    f"WITH {sql.VALIDATED_LINES_CTE} FROM judged_lines WHERE line_status <> 'skipped'"
)
