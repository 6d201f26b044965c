"""Incrementally maintain each loan's latest balance from a stream of statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide, when

from loanloom.functions.values import nan_to_null
from loanloom.operators.columns import union_all
from loanloom.operators.history import latest_per_key
from loanloom.plans.lender import LOAN_ID, MONTH_COL
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.scratch import write_table
from loanloom.streaming.job import StreamJob

DAYS_PAST_DUE_COL = "sk_dpd"
INSTALMENTS_LEFT_COL = "cnt_instalment_future"

PARTIAL_AGG_KEYS = (LOAN_ID, MONTH_COL, DAYS_PAST_DUE_COL)
PARTIAL_AGG_SCHEMA = (
    f"{LOAN_ID} bigint, {MONTH_COL} int, {DAYS_PAST_DUE_COL} int,"
    " n_rows bigint, left_sum double, left_count bigint"
)
LATEST_BALANCE_SCHEMA = f"{LOAN_ID} bigint, {MONTH_COL} int, n_tied bigint, {DAYS_PAST_DUE_COL} int, {INSTALMENTS_LEFT_COL} double"


class LatestBalances(StreamJob):
    """Aggregates each loan's statements for its latest month, including late and restated ones,
    into one row: statement count, mode of days past due and mean remaining instalments.

    A mode cannot be updated from the previous mode, so the job stores partial aggregates per loan
    and days-past-due value. These are additive, which allows map-side aggregation before a shuffle.
    A per-key state function would instead send all rows of a hot key through a single task.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.tallies = KeyedTable(
            spark, f"{base_dir}/tallies", [LOAN_ID], PARTIAL_AGG_SCHEMA
        )
        self.current = KeyedTable(
            spark, f"{base_dir}/current", [LOAN_ID], LATEST_BALANCE_SCHEMA
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = str(batch_id)
        if batch_name not in self.tallies.batches():
            merged_df = _merge_partial_aggregates(
                self.tallies.read(only=batch_df),
                batch_df.filter(col(MONTH_COL).isNotNull()),
            )
            merged_df = write_table(merged_df, f"{self.folder}/merging")
            self.tallies.upsert(
                latest_per_key(merged_df, [LOAN_ID], [MONTH_COL]), batch_name
            )
        self.current.upsert(
            _finalize_aggregates(self.tallies.written_by([batch_name])), batch_name
        )

    def result(self) -> DataFrame:
        return self.current.read()


def _merge_partial_aggregates(
    partials_df: DataFrame, statements_df: DataFrame
) -> DataFrame:
    remaining = nan_to_null(statements_df.schema[INSTALMENTS_LEFT_COL])
    measures = {
        "n_rows": lit(1),
        "left_sum": remaining,
        "left_count": remaining.isNotNull().cast("int"),
    }
    incoming_df = statements_df.select(
        *PARTIAL_AGG_KEYS, *(expr.alias(name) for name, expr in measures.items())
    )
    sum_exprs = (F.sum(name).alias(name) for name in measures)
    return (
        union_all([partials_df, incoming_df]).groupBy(*PARTIAL_AGG_KEYS).agg(*sum_exprs)
    )


def _finalize_aggregates(partials_df: DataFrame) -> DataFrame:
    days_past_due = col(DAYS_PAST_DUE_COL)
    mode_struct = F.min(
        when(days_past_due.isNotNull(), struct(-col("n_rows"), days_past_due))
    )
    return partials_df.groupBy(LOAN_ID, MONTH_COL).agg(
        F.sum("n_rows").alias("n_tied"),
        mode_struct[DAYS_PAST_DUE_COL].alias(DAYS_PAST_DUE_COL),
        try_divide(F.sum("left_sum"), F.sum("left_count")).alias(INSTALMENTS_LEFT_COL),
    )
