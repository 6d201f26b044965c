"""Queries that incrementally update stored tables from new batches."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans.incremental import (
    LoanPaymentCounts,
    MissedPaymentFeature,
    upsert_latest,
)
from loanloom.plans.lender import LOAN_ID, MONTH_COL
from loanloom.queries import shared_sql as sql
from loanloom.queries.payments import PAYMENT_HISTORY_TABLES
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.scratch import scratch_folder
from loanloom.sources.tables import read_table, read_tables
from loanloom.streaming.replay import write_replay_batches

_ALL_PAYMENTS = f"""{sql.VALIDATED_LINES_CTE},
all_payments AS (
    SELECT *, false AS delivered FROM installment_payments
    UNION ALL BY NAME
    SELECT *, true AS delivered FROM judged_lines WHERE line_status = 'accepted')"""


def missed_payment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new payment files into the stored per-loan counts, twice to exercise idempotency."""
    counts = LoanPaymentCounts(spark, scratch_folder(spark, "payment-counts"))
    counts.start(read_table(spark, data_dir, "installment_payments"))
    lines = read_table(spark, data_dir, "payment_file_lines")
    counts.merge(lines)
    counts.merge(lines)
    return counts.table.read()


MERGED_COUNTS_SQL = f"""
WITH {_ALL_PAYMENTS}
SELECT sk_id_prev, count(*) AS n_payments, {sql.COUNT_MISSED}::INTEGER AS num_missed_payments,
       CASE WHEN bool_and(delivered) THEN 'inserted' WHEN bool_or(delivered) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM all_payments GROUP BY sk_id_prev"""


def latest_balance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order batches into a stored table of each card's latest statements.

    The first batch is replayed at the end to exercise idempotency.
    """
    statements = read_table(spark, data_dir, "card_balances").select(
        LOAN_ID,
        MONTH_COL,
        "amt_balance",
        "amt_credit_limit",
        "name_contract_status",
        "sk_dpd",
    )
    target_table = KeyedTable(
        spark, scratch_folder(spark, "card-statements"), [LOAN_ID], statements.schema
    )
    batch_paths = write_replay_batches(statements, by=statements.columns)
    for path in batch_paths + batch_paths[:1]:
        upsert_latest(
            target_table,
            spark.read.schema(statements.schema).parquet(path),
            MONTH_COL,
            batch=path,
        )
    return target_table.read()


LATEST_CARD_STATEMENTS_SQL = f"""
SELECT sk_id_prev, months_balance, amt_balance, amt_credit_limit, name_contract_status, sk_dpd
FROM {sql.latest("card_balances", "sk_id_prev", "months_balance")}"""


def applicant_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the missed-payment feature, refresh it from new files, and report changed applicants."""
    feature = MissedPaymentFeature(spark, scratch_folder(spark, "missed-payments"))
    feature.start(*read_tables(spark, data_dir, PAYMENT_HISTORY_TABLES).values())
    return feature.refresh(read_table(spark, data_dir, "payment_file_lines"))


FEATURE_CHANGES_SQL = f"""
WITH {_ALL_PAYMENTS},
counts AS (
    SELECT sk_id_prev, sum(missed) FILTER (NOT delivered) AS earlier, sum(missed) AS later
    FROM (SELECT sk_id_prev, delivered, {sql.COUNT_MISSED} AS missed FROM all_payments GROUP BY ALL)
    GROUP BY sk_id_prev)
SELECT sk_id_curr, coalesce({sql.mode("earlier")}, 0)::INTEGER AS old_missed,
       coalesce({sql.mode("later")}, 0)::INTEGER AS new_missed
FROM applications
JOIN {sql.latest("prior_applications", "sk_id_curr", "days_decision")} USING (sk_id_curr)
JOIN counts USING (sk_id_prev)
GROUP BY sk_id_curr HAVING old_missed <> new_missed"""
