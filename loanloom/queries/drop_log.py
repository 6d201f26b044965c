"""Queries on the log of features dropped by past feature selection runs."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.drop_log import drops_by_classifier, parse_drop_log
from loanloom.plans.selection import tally_stage
from loanloom.queries.shared_sql import DROPPED_NAMES_CTE
from loanloom.sources.scratch import scratch_folder
from loanloom.sources.tables import read_table
from loanloom.sources.text_files import write_lines


def drop_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the drop log into one row per feature listed on each line."""
    parsed_df = parse_drop_log(read_table(spark, data_dir, "drop_log"))
    return parsed_df.select("line_id", "list_position", "classifier", "feature")


LISTED_FEATURES_SQL = f"""
WITH {DROPPED_NAMES_CTE}
SELECT line_id,
       (row_number() OVER (PARTITION BY line_id ORDER BY piece_no))::INTEGER AS list_position,
       classifier, feature
FROM dropped_names"""


def drop_tally_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as text files, then read them to count how often each feature was dropped."""
    log_path = f"{scratch_folder(spark, 'drop-log')}/lines"
    write_lines(read_table(spark, data_dir, "drop_log"), log_path)
    return tally_stage(spark, log_path)


DROP_COUNTS_SQL = f"""
WITH {DROPPED_NAMES_CTE}
SELECT feature, count(*) AS times_dropped,
       (row_number() OVER (ORDER BY count(*) DESC, feature))::INTEGER AS place
FROM dropped_names GROUP BY feature"""


def drop_tally_by_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drops per classifier and feature, and how many classifiers dropped each feature."""
    return drops_by_classifier(read_table(spark, data_dir, "drop_log"))


DROPS_BY_CLASSIFIER_SQL = f"""
WITH {DROPPED_NAMES_CTE}
SELECT classifier, feature, count(*) AS times_dropped, count(DISTINCT line_id) AS n_lines,
       (SELECT count(DISTINCT classifier) FROM dropped_names WHERE feature = own.feature)
           AS n_classifiers
FROM dropped_names AS own GROUP BY classifier, feature"""
