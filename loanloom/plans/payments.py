"""Missed payment aggregates per loan and per applicant, and ingestion of payment files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from loanloom.functions.payments import is_missed_payment
from loanloom.operators.collapse import count_where, group_mean, group_mode
from loanloom.operators.history import latest_per_key
from loanloom.operators.raw_lines import ACCEPTED, SKIPPED, parse_and_validate_lines
from loanloom.plans.lender import (
    APPLICANT_ID,
    DECISION_DAY_COL,
    LOAN_ID,
    MISSED_PAYMENTS_COL,
)
from loanloom.sources.scratch import materialize, scratch_scope, write_table
from loanloom.threads import run_in_parallel

PAYMENT_SCHEMA = (
    StructType()
    .add(LOAN_ID, LongType())
    .add(APPLICANT_ID, LongType())
    .add("num_instalment_version", IntegerType())
    .add("num_instalment_number", IntegerType())
    .add("days_instalment", IntegerType())
    .add("days_entry_payment", IntegerType())
    .add("amt_instalment", DoubleType())
    .add("amt_payment", DoubleType())
)


def count_missed_payments_per_loan(payments: DataFrame) -> DataFrame:
    """Return num_missed_payments for each loan."""
    return count_where(payments, [LOAN_ID], is_missed_payment(), MISSED_PAYMENTS_COL)


def payment_counts(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return n_payments, num_missed_payments and ``extra_aggs`` per loan. Supports streaming."""
    missed_count = count_if(is_missed_payment()).cast("int").alias(MISSED_PAYMENTS_COL)
    return payments.groupBy(LOAN_ID).agg(
        count("*").alias("n_payments"), missed_count, *extra_aggs
    )


def get_latest_prior_applications(prior_applications: DataFrame) -> DataFrame:
    """Return each applicant's latest prior applications by decision day, including ties."""
    return latest_per_key(prior_applications, [APPLICANT_ID], [DECISION_DAY_COL])


def summarize_latest_loans(
    applications: DataFrame, prior_applications: DataFrame, payments: DataFrame
) -> DataFrame:
    """Summarize each applicant's latest prior applications: their count, mean credit amount
    and the mode of their missed payment counts. Missing values are filled with 0."""
    loans_df = get_latest_prior_applications(prior_applications).select(
        APPLICANT_ID, LOAN_ID, "amt_credit"
    )
    loans_df = materialize(
        loans_df.join(count_missed_payments_per_loan(payments), LOAN_ID, "left").drop(
            LOAN_ID
        )
    )
    mean_amounts_df = group_mean(
        loans_df, [APPLICANT_ID], ["amt_credit"], count_as="n_latest"
    )
    missed_modes_df = group_mode(loans_df, [APPLICANT_ID], [MISSED_PAYMENTS_COL])
    return (
        applications.select(APPLICANT_ID)
        .join(
            mean_amounts_df.withColumnRenamed("amt_credit", "amt_credit_prev"),
            APPLICANT_ID,
            "left",
        )
        .join(missed_modes_df, APPLICANT_ID, "left")
        .fillna(0)
    )


def summarize_payment_history(
    applications: DataFrame, prior_applications: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count payments and missed payments across all prior loans for each application.

    Payments are pre-aggregated per loan, and loans per applicant, so both joins are on unique
    keys.
    """
    applicant_totals_df = (
        prior_applications.select(LOAN_ID, APPLICANT_ID)
        .join(payment_counts(payments), LOAN_ID, "left")
        .groupBy(APPLICANT_ID)
        .agg(
            count("*").alias("n_prior"),
            count("n_payments").alias("n_paying_loans"),
            F.sum("n_payments").alias("n_payments"),
            F.sum(MISSED_PAYMENTS_COL).alias("n_missed"),
        )
    )
    return (
        applications.select(APPLICANT_ID)
        .join(applicant_totals_df, APPLICANT_ID, "left")
        .fillna(0)
        .withColumn("missed_share", try_divide("n_missed", "n_payments"))
    )


def parse_payment_lines(lines_df: DataFrame) -> DataFrame:
    """Add line_status and the typed payment columns to raw lines."""
    return parse_and_validate_lines(lines_df, PAYMENT_SCHEMA, key=LOAN_ID)


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as typed rows, without the raw text."""
    return parsed_df.filter(col("line_status") == ACCEPTED).drop("line_text")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the data lines that failed validation, with their raw text and status."""
    return parsed_df.filter(~col("line_status").isin(ACCEPTED, SKIPPED)).drop(
        *PAYMENT_SCHEMA.names
    )


@scratch_scope()
def ingest_payment_lines(
    lines_df: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the ``accepted`` and ``quarantine`` tables. A rerun overwrites both."""
    parsed_df = materialize(parse_payment_lines(lines_df))
    outputs = {
        "accepted": get_accepted_rows(parsed_df),
        "quarantine": get_rejected_lines(parsed_df),
    }
    accepted_df, quarantine_df = run_in_parallel(
        lines_df.sparkSession,
        lambda name: write_table(outputs[name], f"{output_dir}/{name}"),
        outputs,
    )
    return accepted_df, quarantine_df
