"""CSV directories for passing intermediate tables between pipeline stages."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from loanloom.sources import files
from loanloom.sources.csv_files import has_multiline_fields, read_csv, write_csv


@dataclass(frozen=True)
class StageFolder:
    """A directory of CSV files with a manifest, which is written last.

    The manifest records the schema and whether the files are splittable. It also lets a restarted
    run check that the output is complete and which inputs and settings produced it.
    """

    spark: SparkSession
    path: str

    def write(
        self, df: DataFrame, lineage: dict | None = None, report: dict | None = None
    ) -> None:
        """Overwrite the directory with ``df`` and write its manifest.

        ``lineage`` identifies the inputs and settings that produced the data, and ``report``
        contains any stage metrics to store with it.
        """
        write_csv(df, self.path)
        has_string_cols = any(
            isinstance(field.dataType, StringType) for field in df.schema
        )
        manifest = {
            "version": uuid.uuid4().hex,
            "made_from": lineage,
            "report": report,
            "bytes": files.get_size_in_bytes(self.spark, self.path),
            "schema": df.schema.jsonValue(),
            "multiline": has_string_cols
            and has_multiline_fields(self.spark, self.path),
        }
        files.write_json(self.spark, self._manifest_path, manifest)

    def read(self) -> DataFrame:
        """Read all files into a DataFrame.

        The schema is inferred only when there is no manifest, as with output from other tools.
        """
        manifest = self._manifest()
        if manifest is None:
            if self._is_uncommitted():
                raise OSError(
                    f"{self.path} holds the files of a write that did not finish"
                )
            return read_csv(self.spark, self.path)
        if not self._is_whole(manifest):
            raise OSError(f"{self.path} has lost or gained data since it was written")
        schema = StructType.fromJson(manifest["schema"])
        return read_csv(
            self.spark, f"{self.path}/part-*", schema, manifest.get("multiline")
        )

    def is_finished(self, lineage: dict | None = None) -> bool:
        """Return whether a write with this ``lineage`` completed and its size is unchanged."""
        manifest = self._manifest()
        return (
            bool(manifest)
            and manifest["made_from"] == lineage
            and self._is_whole(manifest)
        )

    def version(self) -> str | None:
        """Return the latest write's unique ID, which downstream stages use to track their input."""
        manifest = self._manifest()
        return manifest and manifest["version"]

    def report(self) -> dict | None:
        """Return the stage metrics stored in the manifest."""
        manifest = self._manifest()
        return manifest and manifest["report"]

    @property
    def _manifest_path(self) -> str:
        return f"{self.path}/_manifest.json"

    def _manifest(self) -> dict | None:
        return files.read_json(self.spark, self._manifest_path)

    def _is_uncommitted(self) -> bool:
        if files.glob_exists(self.spark, f"{self.path}/_SUCCESS"):
            return False
        return files.glob_exists(self.spark, self.path + "/{_temporary,part-*}")

    def _is_whole(self, manifest: dict) -> bool:
        manifest_size = files.get_size_in_bytes(self.spark, self._manifest_path)
        return (
            files.get_size_in_bytes(self.spark, self.path) - manifest_size
            == manifest["bytes"]
        )
