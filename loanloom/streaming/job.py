"""Base classes for streaming jobs with checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanloom.sources import files
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.scratch import write_table

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Keep state off-heap in RocksDB. With changelog checkpointing, each batch uploads only its changes.
ROCKSDB_STATE_CONFIG = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under one directory.

    When restarted on the same directory, the job resumes from its checkpoint. Spark then replays
    any interrupted micro-batch, so ``store`` must be idempotent.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.folder = spark, base_dir

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or run every ``trigger_interval`` (e.g. '5 minutes')."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def append(self, table_name: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch to an output table, overwriting any earlier attempt at the same batch."""
        write_table(df, f"{self.folder}/{table_name}/batch_id={batch_id}")

    def appended(self, table_name: str, schema: StructType | str) -> DataFrame:
        """Read all rows appended to an output table."""
        path = f"{self.folder}/{table_name}"
        paths = [path] if files.exists(self.spark, path) else []
        return self.spark.read.schema(schema).parquet(*paths).drop("batch_id")


class RunningTotals(StreamJob):
    """A streaming aggregation whose changed rows are upserted into an output table.

    Each batch is pre-aggregated before the shuffle, so a hot key contributes one row per task.
    There is no watermark: late data is never dropped, and the state holds one row per key.
    """

    key: str
    schema: str
    state_settings: Mapping[str, str] = ROCKSDB_STATE_CONFIG

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.table = KeyedTable(spark, f"{base_dir}/totals", [self.key], self.schema)

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Compute the totals per key."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with _use_default_config(stream_df.sparkSession, self.state_settings):
            return super().start(self.aggregate(stream_df), trigger_interval)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(batch_df, str(batch_id)):
            # Spark only updates state when a batch is consumed, so consume replayed batches too.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.table.read()


@contextmanager
def _use_default_config(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
