"""Distribute this package to executors so that Python workers can import it."""

import io
import threading
import uuid
import weakref
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from loanloom.sources import files
from loanloom.sources.scratch import scratch_folder

_lock = threading.Lock()
_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to all current and future executors, once per application."""
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        zip_path = (
            f"{scratch_folder(spark, 'code')}/{__package__}-{uuid.uuid4().hex}.zip"
        )
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_contexts.add(spark.sparkContext)


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
