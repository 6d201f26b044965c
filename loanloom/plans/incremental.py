"""Persisted tables that are updated incrementally, without reprocessing historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from loanloom.operators.collapse import group_mode
from loanloom.operators.columns import union_all
from loanloom.operators.history import latest_per_key
from loanloom.operators.joins import null_safe_semi_join
from loanloom.plans.lender import APPLICANT_ID, LOAN_ID, MISSED_PAYMENTS_COL
from loanloom.plans.payments import (
    get_accepted_rows,
    parse_payment_lines,
    get_latest_prior_applications,
    payment_counts,
)
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.scratch import materialize, write_table

INITIAL_BATCH = "start"
COUNTS_SCHEMA = f"{LOAN_ID} bigint, n_payments bigint, {MISSED_PAYMENTS_COL} int, change_kind string"
FEATURE_SCHEMA = f"{APPLICANT_ID} bigint, {MISSED_PAYMENTS_COL} int"


def upsert_latest(
    table: KeyedTable, updates_df: DataFrame, order_by: str, batch: str
) -> bool:
    """Upsert the latest rows per key. Return False if ``batch`` has already been applied.

    Rows with a newer offset replace the key's existing rows, rows with an equal offset are
    appended, and rows with an older or null offset are ignored.
    """
    if batch in table.batches():
        return False
    existing_df = materialize(table.read(only=updates_df))
    return table.upsert(
        latest_per_key(union_all([existing_df, updates_df]), table.keys, [order_by]),
        batch,
    )


class LoanPaymentCounts:
    """Persisted counts of payments and missed payments per loan.

    change_kind is 'inserted' for loans that appear only in incremental files. Loans from the
    initial load are 'updated' if those files added payments, and 'unchanged' otherwise.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.table = KeyedTable(spark, f"{folder}/counts", [LOAN_ID], COUNTS_SCHEMA)

    def start(self, payments: DataFrame) -> None:
        """Load the initial payment counts, unless the table is already initialized."""
        counts_df = payment_counts(payments).withColumn("change_kind", lit("unchanged"))
        self.table.upsert(counts_df, INITIAL_BATCH)

    def applied_files(self) -> DataFrame:
        """Return the file_name of every file merged so far."""
        manifest_paths = [
            self._file_list(batch)
            for batch in self.table.batches()
            if batch != INITIAL_BATCH
        ]
        return self.spark.read.schema("file_name string").parquet(*manifest_paths)

    def merge(self, lines_df: DataFrame) -> bool:
        """Merge accepted lines from unprocessed files. Return False if there are no new files.

        A batch's file manifest is written first, but is read only after the batch's counts are
        committed, so a file is recorded as applied if and only if it has been counted.
        """
        batches = self.table.batches()
        if INITIAL_BATCH not in batches:
            raise RuntimeError(
                f"the payment counts in {self.folder} have not been started"
            )
        incoming_files_df = lines_df.select("file_name").distinct()
        batch = f"delivery-{len(batches)}"
        new_files_df = write_table(
            incoming_files_df.join(self.applied_files(), "file_name", "left_anti"),
            self._file_list(batch),
        )
        if new_files_df.isEmpty():
            return False

        parsed_df = parse_payment_lines(
            null_safe_semi_join(lines_df, new_files_df, ["file_name"])
        )
        new_counts_df = materialize(payment_counts(get_accepted_rows(parsed_df)))
        in_initial_load = bool_or(col("change_kind") != "inserted")
        merged_df = (
            union_all([self.table.read(only=new_counts_df), new_counts_df])
            .groupBy(LOAN_ID)
            .agg(
                F.sum("n_payments").alias("n_payments"),
                F.sum(MISSED_PAYMENTS_COL).cast("int").alias(MISSED_PAYMENTS_COL),
                when(in_initial_load, "updated")
                .otherwise("inserted")
                .alias("change_kind"),
            )
        )
        return self.table.upsert(merged_df, batch)

    def _file_list(self, batch: str) -> str:
        return f"{self.folder}/files/{batch}"


class MissedPaymentFeature:
    """Persisted num_missed_payments per application: the mode of the missed payment counts of
    its latest prior loans, or 0 if there are none."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.counts = LoanPaymentCounts(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/feature", [APPLICANT_ID], FEATURE_SCHEMA
        )
        self._latest_loans = f"{folder}/latest_loans"

    def start(
        self,
        applications: DataFrame,
        prior_applications: DataFrame,
        payments: DataFrame,
    ) -> None:
        """Compute the feature for every application, unless the table is already initialized."""
        if INITIAL_BATCH in self.table.batches():
            return
        self.counts.start(payments)
        applicants_df = applications.select(APPLICANT_ID)
        latest_prior_df = get_latest_prior_applications(prior_applications).select(
            APPLICANT_ID, LOAN_ID
        )
        loans_df = write_table(
            latest_prior_df.join(applicants_df, APPLICANT_ID, "left_semi"),
            self._latest_loans,
        )
        feature_df = applicants_df.join(
            self._feature_of(loans_df), APPLICANT_ID, "left"
        ).fillna(0)
        self.table.upsert(feature_df, INITIAL_BATCH)

    def refresh(self, lines_df: DataFrame) -> DataFrame:
        """Merge incoming lines and return the changed applications with old_missed and new_missed.

        Only applicants with a new payment on one of their latest loans are recomputed. This also
        covers batches that a failed run counted but did not apply to the feature table.
        """
        self.counts.merge(lines_df)
        counted_batches = self.counts.table.batches()
        pending_batches = counted_batches[
            counted_batches.index(self.table.batches()[-1]) + 1 :
        ]
        loans_df = self.spark.read.parquet(self._latest_loans)
        updated_loans_df = null_safe_semi_join(
            loans_df, self.counts.table.written_by(pending_batches), [LOAN_ID]
        )
        affected_loans_df = materialize(
            null_safe_semi_join(loans_df, updated_loans_df, [APPLICANT_ID])
        )

        old_df = self.table.read(only=affected_loans_df).withColumnRenamed(
            MISSED_PAYMENTS_COL, "old_missed"
        )
        new_df = self._feature_of(affected_loans_df).withColumnRenamed(
            MISSED_PAYMENTS_COL, "new_missed"
        )
        changes_df = materialize(
            old_df.join(new_df, APPLICANT_ID).filter("old_missed != new_missed")
        )
        updates_df = changes_df.select(
            APPLICANT_ID, col("new_missed").alias(MISSED_PAYMENTS_COL)
        )
        self.table.upsert(updates_df, counted_batches[-1])
        return changes_df

    def _feature_of(self, loans_df: DataFrame) -> DataFrame:
        loan_counts_df = loans_df.join(self.counts.table.read(only=loans_df), LOAN_ID)
        return group_mode(loan_counts_df, [APPLICANT_ID], [MISSED_PAYMENTS_COL])
