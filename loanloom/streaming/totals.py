"""Running counts of payments, predictions and dropped features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.drop_log import count_drops
from loanloom.operators.metrics import compute_binary_metrics
from loanloom.plans.lender import LOAN_ID, MISSED_PAYMENTS_COL
from loanloom.plans.payments import payment_counts
from loanloom.streaming.job import RunningTotals


class PaymentTotals(RunningTotals):
    """Tracks each loan's payment count, missed payments and last payment day from a stream."""

    key = LOAN_ID
    schema = f"{LOAN_ID} bigint, n_payments bigint, {MISSED_PAYMENTS_COL} int, last_payment_day int"

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return payment_counts(
            stream_df, F.max("days_entry_payment").alias("last_payment_day")
        )


class ConfusionTotals(RunningTotals):
    """Tracks each model's confusion matrix and F1 score from a stream of predictions."""

    key = "model_name"
    schema = "model_name string, n_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, f1 double"
    # The state is only one row per model, so it fits in the default on-heap state store.
    state_settings = {}

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        metrics_df = compute_binary_metrics(stream_df, by=[self.key])
        return metrics_df.select(self.key, "n_rows", "tp", "fp", "fn", "tn", "f1")


class DropTotals(RunningTotals):
    """Tracks each feature's drop count and the line ID of its last drop from a log stream."""

    key = "feature"
    schema = "feature string, times_dropped bigint, last_line_id bigint"

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return count_drops(stream_df, extra=[F.max("line_id").alias("last_line_id")])
