"""Queries that compute evaluation metrics from logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import metrics
from loanloom.operators.joins import join_lookup_table
from loanloom.plans.lender import APPLICANT_ID
from loanloom.queries.shared_sql import CONFUSION_COUNTS, F1
from loanloom.sources.tables import read_table

MODEL_RUN_KEYS = ("run_id", "model_name")
SEGMENT_COLUMNS = ("name_contract_type", "name_income_type")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, error count, precision, recall and F1 per model run."""
    return metrics.compute_binary_metrics(
        read_table(spark, data_dir, "prediction_log"), by=MODEL_RUN_KEYS
    )


BINARY_METRICS_SQL = f"""
SELECT run_id, model_name, {CONFUSION_COUNTS},
       (tp + tn) / n_rows AS accuracy, fp + fn AS num_wrong,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score, {F1} AS f1
FROM prediction_log GROUP BY run_id, model_name"""


def best_model_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best models by accuracy, by F1 and by error count, including ties."""
    return metrics.select_best_models(binary_metrics(spark, data_dir), *MODEL_RUN_KEYS)


BEST_MODELS_SQL = f"""
SELECT run_id, metric, model_name, score
FROM ({BINARY_METRICS_SQL}) UNPIVOT (score FOR metric IN (accuracy, f1, num_wrong))
WINDOW rivals AS (PARTITION BY run_id, metric)
QUALIFY score = if(metric = 'num_wrong', min(score) OVER rivals, max(score) OVER rivals)"""


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and F1 per model run, segmented by contract and income type."""
    segments = read_table(spark, data_dir, "applications").select(
        APPLICANT_ID, *SEGMENT_COLUMNS
    )
    predictions = join_lookup_table(
        read_table(spark, data_dir, "prediction_log"), segments, APPLICANT_ID
    )
    segment_metrics = metrics.compute_binary_metrics(
        predictions, by=[*MODEL_RUN_KEYS, *SEGMENT_COLUMNS]
    )
    return segment_metrics.select(
        *MODEL_RUN_KEYS, *SEGMENT_COLUMNS, "n_rows", "tp", "fp", "fn", "tn", "f1"
    )


SEGMENT_METRICS_SQL = f"""
SELECT run_id, model_name, name_contract_type, name_income_type, {CONFUSION_COUNTS}, {F1} AS f1
FROM prediction_log LEFT JOIN applications USING (sk_id_curr)
GROUP BY run_id, model_name, name_contract_type, name_income_type"""
