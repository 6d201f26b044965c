"""A persistent table that supports upserts by key from incremental and streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from loanloom.operators.columns import union_all
from loanloom.operators.joins import prepare_null_safe_join, null_safe_semi_join
from loanloom.sources import files
from loanloom.sources.scratch import materialize, scratch_scope, write_table

NUM_BUCKETS = 16
_BUCKET_COL = "key_bucket"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table with one directory per batch.

    Each batch writes only the keys it changes, superseding their rows in earlier batches, and
    becomes visible once it is recorded in a commit file. Upserts are therefore atomic and
    idempotent. Every ``compact_every`` batches, the table is compacted into a full snapshot and
    older directories are no longer read. Old files are never deleted. Concurrent writers are not
    supported.

    Snapshots are partitioned into ``NUM_BUCKETS`` buckets by key hash, so key lookups read only
    the relevant partitions.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType | str
    compact_every: int = 16

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return self._commit()["batches"]

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``."""
        commit = self._commit()
        if not commit["batches"]:
            return self._read_folders()
        base_dir, *delta_dirs = map(
            self._folder, range(commit["base"], len(commit["batches"]))
        )
        base_paths = [base_dir] if only is None else self._buckets_of(only, base_dir)
        return self._overlay(
            [self._read_folders(*base_paths), *map(self._read_folders, delta_dirs)],
            only,
        )

    def written_by(self, batch_ids: Sequence[str]) -> DataFrame:
        """Return the rows written by the given batches, covering at least the keys they changed."""
        committed_ids = self.batches()
        return self._read_folders(
            *(self._folder(committed_ids.index(batch_id)) for batch_id in batch_ids)
        )

    @scratch_scope()
    def upsert(self, df: DataFrame, batch_id: str) -> bool:
        """Upsert ``df`` by key. Return False if ``batch_id`` was already committed."""
        commit = self._commit()
        if batch_id in commit["batches"]:
            return False
        base_version, version = commit["base"], len(commit["batches"])
        if version - base_version >= self.compact_every:
            previous_dfs = (
                self._read_folders(self._folder(i))
                for i in range(base_version, version)
            )
            df = self._overlay([*previous_dfs, materialize(df)])
            base_version = version
        if version == base_version:
            self._write_buckets(df, self._folder(version))
        else:
            write_table(df, self._folder(version))
        commit = {"base": base_version, "batches": [*commit["batches"], batch_id]}
        files.write_json(self.spark, f"{self.path}/commits/{version:08d}.json", commit)
        return True

    def _overlay(
        self, batch_dfs: list[DataFrame], only: DataFrame | None = None
    ) -> DataFrame:
        """Merge batches, keeping each key's rows from the latest batch that contains it."""
        base_df, *delta_dfs = (
            df.withColumn("_batch", lit(i)) for i, df in enumerate(batch_dfs)
        )
        merged_df = union_all([base_df, *delta_dfs])
        if only is not None:
            merged_df = null_safe_semi_join(merged_df, only, self.keys)
        if delta_dfs:
            changes_df = union_all(delta_dfs).select(
                *self.keys, col("_batch").alias("_changed_in")
            )
            changes_df, key_conditions = prepare_null_safe_join(
                changes_df.distinct(), self.keys
            )
            is_superseded = [*key_conditions, col("_batch") < col("_changed_in")]
            merged_df = merged_df.join(changes_df, is_superseded, "left_anti")
        return merged_df.drop("_batch")

    def _commit(self) -> dict:
        for name in reversed(files.list_directory(self.spark, f"{self.path}/commits")):
            if commit := files.read_json(self.spark, f"{self.path}/commits/{name}"):
                return commit
        return {"base": 0, "batches": []}

    def _folder(self, version: int) -> str:
        return f"{self.path}/rows/{version:08d}"

    def _bucket(self) -> Column:
        return pmod(
            xxhash64(*(col(key).cast("string") for key in self.keys)), NUM_BUCKETS
        )

    def _write_buckets(self, df: DataFrame, snapshot_dir: str) -> None:
        files.check_safe_to_overwrite(self.spark, snapshot_dir, f"{_BUCKET_COL}=*")
        bucketed_df = df.withColumn(_BUCKET_COL, self._bucket()).hint(
            "rebalance", _BUCKET_COL
        )
        bucketed_df.write.mode("overwrite").partitionBy(_BUCKET_COL).parquet(
            snapshot_dir
        )

    def _buckets_of(self, only: DataFrame, snapshot_dir: str) -> list[str]:
        """Return the partition directories that may contain the keys in ``only``."""
        key_buckets = {
            row[0] for row in only.select(self._bucket()).distinct().collect()
        }
        pruned_partitions = {
            f"{_BUCKET_COL}={bucket}"
            for bucket in range(NUM_BUCKETS)
            if bucket not in key_buckets
        }
        partitions = (
            name
            for name in files.list_directory(self.spark, snapshot_dir)
            if name[0] not in "._"
        )
        return [
            f"{snapshot_dir}/{name}"
            for name in partitions
            if name not in pruned_partitions
        ]

    def _read_folders(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
