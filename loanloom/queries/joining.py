"""Queries that join tables, union them and filter them by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanloom.operators.collapse import split_duplicated
from loanloom.operators.columns import report_per_table, suffix_collisions
from loanloom.operators.joins import (
    join_child_tables,
    join_child_table,
    anti_join_children,
)
from loanloom.plans.features import get_latest_history_rows, suffix_loan_columns
from loanloom.plans.lender import (
    APPLICANT_ID,
    CREDIT_ID,
    DECISION_DAY_COL,
    LABEL_COL,
    LOAN_ID,
    MISSED_PAYMENTS_COL,
    SHARED_LOAN_COLUMNS,
    STATEMENT_TABLES,
)
from loanloom.plans.payments import count_missed_payments_per_loan
from loanloom.queries.shared_sql import COUNT_MISSED, latest
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import read_table, read_tables
from loanloom.threads import run_in_parallel

CREDIT_COLUMNS = (
    APPLICANT_ID,
    CREDIT_ID,
    "credit_active",
    "days_credit",
    "amt_credit_sum",
)


def applicants_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicants with neither a bureau credit nor a prior application."""
    table_names = ("applications", "bureau_credits", "prior_applications")
    applications, *history_dfs = read_tables(spark, data_dir, table_names).values()
    applicants = applications.select(
        APPLICANT_ID, LABEL_COL, "name_contract_type", "amt_credit"
    )
    return anti_join_children(applicants, history_dfs, APPLICANT_ID)


WITHOUT_HISTORY_SQL = """
SELECT sk_id_curr, target, name_contract_type, amt_credit
FROM applications
ANTI JOIN bureau_credits USING (sk_id_curr)
ANTI JOIN prior_applications USING (sk_id_curr)"""


def _split_credits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    credits = read_table(spark, data_dir, "bureau_credits")
    non_null_key_df = credits.filter(col(APPLICANT_ID).isNotNull()).select(
        *CREDIT_COLUMNS
    )
    return split_duplicated(non_null_key_df, [APPLICANT_ID])


def credits_of_repeat_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bureau credit rows that share an applicant ID and therefore need aggregating."""
    duplicate_key_df, _ = _split_credits(spark, data_dir)
    return duplicate_key_df


REPEAT_BORROWER_CREDITS_SQL = f"""
SELECT {", ".join(CREDIT_COLUMNS)} FROM bureau_credits
QUALIFY count(sk_id_curr) OVER (PARTITION BY sk_id_curr) > 1"""


def only_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bureau credit rows of applicants who have exactly one."""
    _, unique_key_df = _split_credits(spark, data_dir)
    return unique_key_df


SINGLE_CREDITS_SQL = f"""
SELECT {", ".join(CREDIT_COLUMNS)} FROM bureau_credits
QUALIFY count(sk_id_curr) OVER (PARTITION BY sk_id_curr) = 1"""


def all_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loan and card statements by column name, keeping duplicates."""
    return report_per_table(
        read_tables(spark, data_dir, STATEMENT_TABLES), lambda df: df
    )


ALL_STATEMENTS_SQL = """
SELECT 'pos_balances' AS table_name, * FROM pos_balances
UNION ALL BY NAME
SELECT 'card_balances' AS table_name, * FROM card_balances"""


def application_prior_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join applications to prior applications, suffixing colliding prior columns with _prev."""
    table_names = ("applications", "prior_applications")
    applications, prior_applications = read_tables(
        spark, data_dir, table_names
    ).values()
    shared_cols = [
        name
        for name in applications.drop(APPLICANT_ID).columns
        if name in prior_applications.columns
    ]
    paired_cols = [name + suffix for name in shared_cols for suffix in ("", "_prev")]
    suffixed_df = suffix_collisions(
        prior_applications, applications.columns, [APPLICANT_ID], "_prev"
    )
    return join_child_table(applications, suffixed_df, APPLICANT_ID).select(
        APPLICANT_ID,
        LOAN_ID,
        LABEL_COL,
        *paired_cols,
        "amt_application",
        DECISION_DAY_COL,
    )


APPLICATIONS_WITH_PRIOR_SQL = """
SELECT sk_id_curr, sk_id_prev, target,
       a.name_contract_type, p.name_contract_type AS name_contract_type_prev,
       a.amt_credit, p.amt_credit AS amt_credit_prev,
       a.amt_annuity, p.amt_annuity AS amt_annuity_prev,
       a.weekday_start, p.weekday_start AS weekday_start_prev,
       a.hour_start, p.hour_start AS hour_start_prev, amt_application, days_decision
FROM applications AS a LEFT JOIN prior_applications AS p USING (sk_id_curr)"""


def attach_loan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join prior applications to their latest loan and card statements and missed payment counts."""

    def get_latest_statements(table_name: str) -> DataFrame:
        statements = read_table(spark, data_dir, table_name).select(
            LOAN_ID, *SHARED_LOAN_COLUMNS
        )
        return materialize(
            get_latest_history_rows(
                table_name, suffix_loan_columns(table_name, statements)
            )
        )

    # Join the counts first, before tied statements can fan a loan out to multiple rows.
    missed_counts = count_missed_payments_per_loan(
        read_table(spark, data_dir, "installment_payments")
    )
    loans = read_table(spark, data_dir, "prior_applications").select(
        LOAN_ID, APPLICANT_ID
    )
    statement_dfs = run_in_parallel(spark, get_latest_statements, STATEMENT_TABLES)
    joined_df = join_child_tables(
        loans.join(missed_counts, LOAN_ID, "left"), statement_dfs, LOAN_ID
    )
    return joined_df.select(
        *joined_df.drop(MISSED_PAYMENTS_COL).columns, MISSED_PAYMENTS_COL
    )


LOANS_WITH_CHILDREN_SQL = f"""
SELECT sk_id_prev, loan.sk_id_curr,
       pos.months_balance AS months_balance_pos_cash,
       pos.name_contract_status AS name_contract_status_pos_cash,
       pos.sk_dpd AS sk_dpd_pos_cash, pos.sk_dpd_def AS sk_dpd_def_pos_cash,
       card.months_balance AS months_balance_credit_card,
       card.name_contract_status AS name_contract_status_credit_card,
       card.sk_dpd AS sk_dpd_credit_card, card.sk_dpd_def AS sk_dpd_def_credit_card,
       num_missed_payments
FROM prior_applications AS loan
LEFT JOIN {latest("pos_balances", "sk_id_prev", "months_balance")} AS pos USING (sk_id_prev)
LEFT JOIN {latest("card_balances", "sk_id_prev", "months_balance")} AS card USING (sk_id_prev)
LEFT JOIN (SELECT sk_id_prev, {COUNT_MISSED}::INTEGER AS num_missed_payments
           FROM installment_payments GROUP BY sk_id_prev) USING (sk_id_prev)"""
