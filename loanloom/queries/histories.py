"""Queries that select the latest records of history tables or aggregate them to one row per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from loanloom.operators.collapse import collapse_duplicates, group_mean, group_mode
from loanloom.operators.columns import get_columns_by_type
from loanloom.operators.history import latest_per_key, with_key_count, with_key_max
from loanloom.plans.lender import (
    APPLICANT_ID,
    CREDIT_ID,
    CREDIT_DAY_COLUMNS,
    DECISION_DAY_COL,
    ID_COLUMNS,
    LOAN_ID,
    MONTH_COL,
)
from loanloom.plans.payments import get_latest_prior_applications
from loanloom.queries.shared_sql import known, latest, mode
from loanloom.sources.scratch import materialize, scratch_folder, write_table
from loanloom.sources.tables import read_table


def latest_bureau_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest monthly balance for each bureau credit, including ties."""
    return latest_per_key(
        read_table(spark, data_dir, "bureau_balances"), [CREDIT_ID], [MONTH_COL]
    )


LATEST_BUREAU_BALANCE_SQL = (
    f"FROM {latest('bureau_balances', 'sk_id_bureau', 'months_balance')}"
)


def balance_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan statement with its loan's latest month and the months between the two."""
    statements = read_table(spark, data_dir, "pos_balances").select(
        LOAN_ID, MONTH_COL, "sk_dpd"
    )
    months_behind = col("latest_month").cast("bigint") - col(MONTH_COL)
    return with_key_max(statements, LOAN_ID, MONTH_COL, "latest_month").withColumn(
        "months_behind", months_behind
    )


BALANCE_RECENCY_SQL = """
SELECT sk_id_prev, months_balance, sk_dpd,
       max(months_balance) OVER (PARTITION BY sk_id_prev) AS latest_month,
       latest_month::BIGINT - months_balance AS months_behind
FROM pos_balances"""


def latest_bureau_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's most recently opened bureau credits; break ties by latest update."""
    credits = read_table(spark, data_dir, "bureau_credits").select(
        APPLICANT_ID, CREDIT_ID, *CREDIT_DAY_COLUMNS, "credit_active", "amt_credit_sum"
    )
    return latest_per_key(credits, [APPLICANT_ID], CREDIT_DAY_COLUMNS)


LATEST_BUREAU_CREDIT_SQL = f"""
SELECT sk_id_curr, sk_id_bureau, days_credit, days_credit_update, credit_active, amt_credit_sum
FROM {latest(latest("bureau_credits", APPLICANT_ID, "days_credit"), APPLICANT_ID, "days_credit_update")}
"""


def tied_latest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tied latest prior applications and write the untied ones to a separate table."""
    prior_applications = read_table(spark, data_dir, "prior_applications").select(
        LOAN_ID, APPLICANT_ID, DECISION_DAY_COL, "name_contract_status", "amt_credit"
    )
    latest_df = materialize(
        get_latest_prior_applications(
            prior_applications.filter(col(APPLICANT_ID).isNotNull())
        )
    )
    tie_counts_df = with_key_count(latest_df, APPLICANT_ID, "n_tied").select(
        *prior_applications.columns, "n_tied"
    )
    untied_df = tie_counts_df.filter("n_tied = 1").drop("n_tied")
    write_table(
        untied_df, f"{scratch_folder(spark, 'ties')}/single_latest_applications"
    )
    return tie_counts_df.filter("n_tied > 1")


TIED_APPLICATIONS_SQL = f"""
SELECT sk_id_prev, sk_id_curr, days_decision, name_contract_status, amt_credit,
       count(*) OVER (PARTITION BY sk_id_curr) AS n_tied
FROM {latest("prior_applications", "sk_id_curr", "days_decision")}
WHERE sk_id_curr IS NOT NULL
QUALIFY n_tied > 1"""


def collapse_credits_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the numeric columns of each applicant's bureau credits."""
    credits = read_table(spark, data_dir, "bureau_credits")
    numeric_cols = get_columns_by_type(credits, NumericType, exclude=ID_COLUMNS)
    return group_mean(credits, [APPLICANT_ID], numeric_cols, count_as="n_rows")


CREDIT_MEANS_SQL = f"""
SELECT sk_id_curr, count(*) AS n_rows, avg({known("COLUMNS('^(days|cnt|amt)_')")})
FROM bureau_credits GROUP BY sk_id_curr"""


def usual_loan_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of status and days past due across each POS or cash loan's statements."""
    statements = read_table(spark, data_dir, "pos_balances")
    return group_mode(
        statements, [LOAN_ID], ["name_contract_status", "sk_dpd", "sk_dpd_def"]
    )


LOAN_STATEMENT_MODES_SQL = f"""
SELECT sk_id_prev, {mode("name_contract_status")} AS name_contract_status,
       {mode("sk_dpd")} AS sk_dpd, {mode("sk_dpd_def")} AS sk_dpd_def
FROM pos_balances GROUP BY sk_id_prev"""


def collapse_cards_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate statements to one row per card: mode for integers and strings, mean for doubles."""
    statements = read_table(spark, data_dir, "card_balances").drop(
        APPLICANT_ID, MONTH_COL
    )
    return collapse_duplicates(statements, [LOAN_ID], how="typed")


TYPICAL_CARD_STATEMENT_SQL = f"""
SELECT sk_id_prev, avg({known("amt_balance")}) AS amt_balance,
       {mode("amt_credit_limit")} AS amt_credit_limit,
       avg({known("amt_drawings")}) AS amt_drawings,
       avg({known("amt_drawings_atm")}) AS amt_drawings_atm,
       avg({known("amt_payment_total")}) AS amt_payment_total,
       {mode("cnt_drawings")} AS cnt_drawings,
       {mode("name_contract_status")} AS name_contract_status,
       {mode("sk_dpd")} AS sk_dpd, {mode("sk_dpd_def")} AS sk_dpd_def
FROM card_balances GROUP BY sk_id_prev"""
