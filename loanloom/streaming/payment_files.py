"""Streaming ingestion of payment files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, regexp_extract, when

from loanloom.functions.payments import is_missed_payment
from loanloom.functions.text import unescape_path
from loanloom.operators.raw_lines import ACCEPTED, SKIPPED
from loanloom.plans.payments import (
    PAYMENT_SCHEMA,
    get_accepted_rows,
    parse_payment_lines,
    get_rejected_lines,
)
from loanloom.streaming.job import StreamJob

# Spark's placeholder for a null or empty value in a partition directory name.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
FILE_STATS_COLUMNS = ("n_lines", "n_skipped", "n_accepted", "n_rejected", "n_missed")
FILE_STATS_SCHEMA = ", ".join(
    ["file_name string", *(f"{name} bigint" for name in FILE_STATS_COLUMNS)]
)


def read_file_stream(
    spark: SparkSession, landing_dir: str, line_end: str | None = None
) -> DataFrame:
    """Stream the text files under ``landing_dir`` as (file_name, line_text) rows.

    A file may also arrive as Spark part files in a partition directory named file_name=NAME.
    If ``line_end`` is not set, CR, LF and CRLF all end a line. Files ending in ._COPYING_ are
    in-progress uploads and are ignored.
    """
    lines_df = spark.readStream.text(
        landing_dir, lineSep=line_end, recursiveFileLookup=True
    )
    raw_partition = regexp_extract(
        "_metadata.file_path", "/file_name=([^/]+)/[^/]+$", 1
    )
    # Unescape twice: Spark escapes the partition value, then the whole path when reporting it.
    partition_value = when(raw_partition == HIVE_DEFAULT_PARTITION, "").otherwise(
        unescape_path(unescape_path(raw_partition))
    )
    name_from_partition = when(raw_partition != "", partition_value)
    file_name = coalesce(name_from_partition, unescape_path(col("_metadata.file_name")))
    return lines_df.select(
        file_name.alias("file_name"), col("value").alias("line_text")
    )


class PaymentFileLoader(StreamJob):
    """Loads each file once, appending accepted lines to a typed table and quarantining rejects."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_payment_lines(batch_df).persist()
        try:
            self.append(
                "accepted", get_accepted_rows(parsed_df).drop("line_status"), batch_id
            )
            self.append("quarantine", get_rejected_lines(parsed_df), batch_id)
            self.append("accounts", _compute_file_stats(parsed_df), batch_id)
        finally:
            parsed_df.unpersist()

    def accepted(self) -> DataFrame:
        """Return the accepted payments with their source file_name."""
        return self.appended("accepted", f"file_name string, {PAYMENT_SCHEMA.toDDL()}")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines: file_name, line_text and line_status (rejection reason)."""
        return self.appended(
            "quarantine", "file_name string, line_text string, line_status string"
        )

    def result(self) -> DataFrame:
        """Return line counts by status and the number of missed payments for each file."""
        stats_df = self.appended("accounts", FILE_STATS_SCHEMA)
        return stats_df.groupBy("file_name").agg(
            *(F.sum(c).alias(c) for c in FILE_STATS_COLUMNS)
        )


def _compute_file_stats(parsed_df: DataFrame) -> DataFrame:
    is_accepted = col("line_status") == ACCEPTED
    is_skipped = col("line_status") == SKIPPED
    return parsed_df.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(is_skipped).alias("n_skipped"),
        count_if(is_accepted).alias("n_accepted"),
        count_if(~is_accepted & ~is_skipped).alias("n_rejected"),
        count_if(is_accepted & is_missed_payment()).alias("n_missed"),
    )
