"""Replay a stored table through a streaming job, for backfills or comparison with batch results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, regexp_replace, xxhash64

from loanloom.sources import files
from loanloom.sources.scratch import scratch_folder
from loanloom.streaming.job import StreamJob
from loanloom.streaming.payment_files import read_file_stream

NUM_REPLAY_BATCHES = 3
_ESCAPE = "\x1b"


def write_replay_batches(
    df: DataFrame,
    by: Sequence[str],
    file_format: str = "parquet",
    partition_cols: Sequence[str] = (),
) -> list[str]:
    """Hash-partition rows into batch directories in one pass, ignoring time order; return the paths.

    Rows with equal ``by`` values share a batch. ``partition_cols`` further partitions each batch.
    """
    spark = df.sparkSession
    staging_dir = f"{scratch_folder(spark, 'deliveries')}/waiting"
    batched_df = df.withColumn("delivery", pmod(xxhash64(*by), NUM_REPLAY_BATCHES))
    batched_df.write.partitionBy("delivery", *partition_cols).format(file_format).save(
        staging_dir
    )
    return [
        f"{staging_dir}/{name}"
        for name in files.list_directory(spark, staging_dir)
        if name.startswith("delivery=")
    ]


def replay_rows(job: StreamJob, df: DataFrame) -> DataFrame:
    """Replay ``df`` as Parquet files and return the job's result."""
    landing_dir = scratch_folder(job.spark, "inbox")
    stream_df = job.spark.readStream.schema(df.schema).parquet(
        landing_dir, recursiveFileLookup=True
    )
    return _replay(job, stream_df, write_replay_batches(df, df.columns), landing_dir)


def replay_files(job: StreamJob, lines_df: DataFrame) -> DataFrame:
    """Replay lines as text files, keeping each file_name in one batch; return the job's result."""
    landing_dir = scratch_folder(job.spark, "inbox")
    key_cols = ["file_name"]
    # Escape a leading byte-order mark: any line may start a file, where the reader would strip it.
    escaped_line = regexp_replace("line_text", f"^(?=[\ufeff{_ESCAPE}])", _ESCAPE)
    batch_paths = write_replay_batches(
        lines_df.select(*key_cols, escaped_line), key_cols, "text", key_cols
    )
    raw_stream_df = read_file_stream(job.spark, landing_dir, line_end="\n")
    stream_df = raw_stream_df.withColumn(
        "line_text", regexp_replace("line_text", f"^{_ESCAPE}", "")
    )
    return _replay(job, stream_df, batch_paths, landing_dir)


def _replay(
    job: StreamJob, stream_df: DataFrame, batch_paths: list[str], landing_dir: str
) -> DataFrame:
    """Run the job once per batch, resuming from its checkpoint each time."""
    for index, batch_path in enumerate(batch_paths):
        files.move(job.spark, batch_path, f"{landing_dir}/{index}")
        job.start(stream_df).awaitTermination()
    return job.result()
