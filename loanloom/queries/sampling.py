"""Queries for class balance, train/test splits, and the sampling stage and its CSV I/O."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from loanloom.operators import sampling
from loanloom.plans.lender import APPLICANT_ID, LABEL_COL
from loanloom.plans.stages import sampling_stage
from loanloom.queries.shared_sql import draw, oversampled
from loanloom.sources.csv_files import read_csv, write_csv
from loanloom.sources.scratch import scratch_folder
from loanloom.sources.stage_folder import StageFolder
from loanloom.sources.tables import read_table

SAMPLE_COLUMNS = (
    APPLICANT_ID,
    LABEL_COL,
    "name_contract_type",
    "amt_credit",
    "days_birth",
)
MIN_CSV_FILES = 4


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application count and resampling ratio for each class."""
    return sampling.class_balance(
        read_table(spark, data_dir, "applications"), LABEL_COL
    )


CLASS_BALANCE_SQL = """
SELECT target, count(*) AS n_rows,
       CASE WHEN target IN (0, 1)
            THEN (SELECT count(*) FROM applications WHERE target = 1 - own.target) / n_rows
       END AS class_ratio
FROM applications AS own GROUP BY target"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each application to train or test using a deterministic 80/20 split."""
    applications_df = read_table(spark, data_dir, "applications").select(
        APPLICANT_ID, LABEL_COL
    )
    return sampling.with_split_name(applications_df, [APPLICANT_ID])


SPLIT_SQL = f"""
SELECT sk_id_curr, target, if({draw("split")} < 0.8, 'train', 'test') AS split_name
FROM applications"""


def split_then_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the applications, then oversample defaults only in training data to avoid leakage."""
    applications_df = read_table(spark, data_dir, "applications")
    amounts_df = applications_df.select(APPLICANT_ID, LABEL_COL, "amt_credit")
    return sampling.split_then_oversample(amounts_df, LABEL_COL, [APPLICANT_ID])


OVERSAMPLED_SPLIT_SQL = f"""
WITH train AS (FROM applications WHERE {draw("split")} < 0.8)
SELECT sk_id_curr, target, amt_credit, 'train' AS split_name FROM {oversampled("train")}
UNION ALL
SELECT sk_id_curr, target, amt_credit, 'test'
FROM applications ANTI JOIN train USING (sk_id_curr) WHERE target IN (0, 1)"""


def random_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each application's train and test copies when oversampling precedes a row-level split.

    This demonstrates data leakage: most defaults appear in both sets, so a model would be
    evaluated on its own training rows.
    """
    applications_df = read_table(spark, data_dir, "applications").select(
        APPLICANT_ID, LABEL_COL
    )
    oversampled_df = sampling.oversample(applications_df, LABEL_COL, copy_no="copy_no")
    is_train = col("split_name") == "train"
    return (
        sampling.with_split_name(oversampled_df, [APPLICANT_ID, "copy_no"])
        .groupBy(APPLICANT_ID, LABEL_COL)
        .agg(
            count("*").alias("n_copies"),
            count_if(is_train).alias("train_copies"),
            count_if(~is_train).alias("test_copies"),
        )
    )


def _export_applications(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Export applications to multiple CSV files and return the stage's input and output paths."""
    applications_df = read_table(spark, data_dir, "applications")
    if applications_df.rdd.getNumPartitions() < MIN_CSV_FILES:
        applications_df = applications_df.repartition(MIN_CSV_FILES, APPLICANT_ID)
    stage_dir = scratch_folder(spark, "sampling-stage")
    StageFolder(spark, f"{stage_dir}/applications").write(applications_df)
    return f"{stage_dir}/applications", f"{stage_dir}/sampled"


def oversample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sampling stage on the applications, oversampling defaulted loans."""
    stage_output = sampling_stage(
        spark, *_export_applications(spark, data_dir), method="oversample"
    )
    return stage_output.read().select(*SAMPLE_COLUMNS)


OVERSAMPLED_SQL = (
    f"SELECT {', '.join(SAMPLE_COLUMNS)} FROM {oversampled('applications')}"
)


def undersample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sampling stage on the applications, undersampling repaid loans."""
    stage_output = sampling_stage(
        spark, *_export_applications(spark, data_dir), method="undersample"
    )
    return stage_output.read().select(*SAMPLE_COLUMNS)


UNDERSAMPLED_SQL = f"""
SELECT {", ".join(SAMPLE_COLUMNS)} FROM applications WHERE target IN (0, 1)
QUALIFY target = 1
     OR {draw("sample")} < count_if(target = 1) OVER () / count_if(target = 0) OVER ()"""


def csv_stage_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sampling stage twice in pass-through mode, writing to the same output directory."""
    stage_paths = _export_applications(spark, data_dir)
    sampling_stage(spark, *stage_paths, method="none")
    return sampling_stage(spark, *stage_paths, method="none").read()


UNCHANGED_APPLICATIONS_SQL = "SELECT * FROM applications"


def csv_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bureau credits to plain CSV and read them back with schema inference."""
    csv_dir = f"{scratch_folder(spark, 'plain-csv')}/bureau_credits"
    write_csv(read_table(spark, data_dir, "bureau_credits"), csv_dir)
    return read_csv(spark, csv_dir)


UNCHANGED_CREDITS_SQL = "SELECT * FROM bureau_credits"
