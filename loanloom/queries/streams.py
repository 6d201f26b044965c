"""Queries that replay a full table through each streaming job, restarting it between batches."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans.lender import APPLICANT_ID
from loanloom.queries import shared_sql as sql
from loanloom.sources.scratch import scratch_folder
from loanloom.sources.tables import read_table
from loanloom.streaming.applications import ApplicationEncoder
from loanloom.streaming.balances import LatestBalances
from loanloom.streaming.payment_files import PaymentFileLoader
from loanloom.streaming.replay import replay_files, replay_rows
from loanloom.streaming.totals import ConfusionTotals, DropTotals, PaymentTotals


def stream_missed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payments and return the total and missed payment counts per loan."""
    job = PaymentTotals(spark, scratch_folder(spark, "payment-totals"))
    return replay_rows(job, read_table(spark, data_dir, "installment_payments"))


PAYMENT_TOTALS_SQL = f"""
SELECT sk_id_prev, count(*) AS n_payments, {sql.COUNT_MISSED}::INTEGER AS num_missed_payments,
       max(days_entry_payment) AS last_payment_day
FROM installment_payments GROUP BY sk_id_prev"""


def stream_latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all balance statements and return the latest per loan, aggregating ties."""
    job = LatestBalances(spark, scratch_folder(spark, "latest-balances"))
    return replay_rows(job, read_table(spark, data_dir, "pos_balances"))


LATEST_BALANCES_SQL = f"""
SELECT sk_id_prev, months_balance, count(*) AS n_tied, {sql.mode("sk_dpd")} AS sk_dpd,
       avg({sql.known("cnt_instalment_future")}) AS cnt_instalment_future
FROM {sql.latest("pos_balances", "sk_id_prev", "months_balance")}
GROUP BY sk_id_prev, months_balance"""


def stream_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payment files from a landing directory and return per-file line counts by status."""
    job = PaymentFileLoader(spark, scratch_folder(spark, "payment-files"))
    return replay_files(job, read_table(spark, data_dir, "payment_file_lines"))


FILE_ACCOUNTS_SQL = f"""
WITH {sql.VALIDATED_LINES_CTE}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (line_status = 'skipped') AS n_skipped,
       count(*) FILTER (line_status = 'accepted') AS n_accepted,
       n_lines - n_skipped - n_accepted AS n_rejected, {sql.COUNT_MISSED} AS n_missed
FROM judged_lines GROUP BY file_name"""


def stream_encode_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all applications, encoding and imputing their features from persisted state."""
    categorical_cols = ["name_income_type", "organization_type"]
    numeric_cols = ["ext_score_2", "cnt_family_members"]
    applications_df = read_table(spark, data_dir, "applications")
    job = ApplicationEncoder(spark, scratch_folder(spark, "encoded-applications"))
    job.learn(
        applications_df,
        read_table(spark, data_dir, "bureau_credits"),
        categorical_cols + numeric_cols,
    )
    indexed_cols = [f"{name}_indexed" for name in categorical_cols]
    encoded_df = replay_rows(job, applications_df)
    return encoded_df.select(APPLICANT_ID, *indexed_cols, *numeric_cols, "days_credit")


ENCODED_APPLICATIONS_SQL = f"""
WITH known AS (FROM applications WHERE target IN (0, 1))
SELECT sk_id_curr,
       {sql.coded("known", "name_income_type")}, {sql.coded("known", "organization_type")},
       coalesce({sql.known("ext_score_2")}, (SELECT avg({sql.known("ext_score_2")}) FROM known), 0)
           AS ext_score_2,
       coalesce(cnt_family_members, (SELECT {sql.mode("cnt_family_members")} FROM known), 0)
           AS cnt_family_members,
       (SELECT coalesce(max(days_credit), 0) FROM bureau_credits
        WHERE sk_id_curr = applications.sk_id_curr) AS days_credit
FROM applications"""


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all predictions and return the confusion matrix counts and F1 score per model."""
    job = ConfusionTotals(spark, scratch_folder(spark, "confusion-totals"))
    return replay_rows(job, read_table(spark, data_dir, "prediction_log"))


CONFUSION_TOTALS_SQL = f"""
SELECT model_name, {sql.CONFUSION_COUNTS}, {sql.F1} AS f1
FROM prediction_log GROUP BY model_name"""


def stream_drop_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full drop log and count how many times each feature was dropped."""
    job = DropTotals(spark, scratch_folder(spark, "drop-totals"))
    return replay_rows(job, read_table(spark, data_dir, "drop_log"))


DROP_TOTALS_SQL = f"""
WITH {sql.DROPPED_NAMES_CTE}
SELECT feature, count(*) AS times_dropped, max(line_id) AS last_line_id
FROM dropped_names GROUP BY feature"""
