"""File utilities for any Hadoop-compatible file system: HDFS, object stores or local disk."""

import json
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def holds(spark: SparkSession, directory: str, path: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""
    qualified_dir, qualified_path = (
        fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for fs, hadoop_path in (
            _resolve_path(spark, directory),
            _resolve_path(spark, path),
        )
    )
    return qualified_path.startswith(qualified_dir)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file, or of a directory's ``_SUCCESS`` marker.

    Returns 0 if the marker is missing. The directory's own timestamp is not used because object
    stores report a synthetic value.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return status.getModificationTime()
    marker_path = f"{path}/_SUCCESS"
    return (
        get_modification_time(spark, marker_path) if exists(spark, marker_path) else 0
    )


def check_safe_to_overwrite(
    spark: SparkSession, path: str, output_glob: str = "part-*"
) -> None:
    """Raise ``FileExistsError`` if ``path`` exists and contains anything but previous output.

    Spark's overwrite mode clears the directory, so a mistyped path could delete unrelated data.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    _, pattern = _resolve_path(spark, f"{path}/{{{output_glob},_*,.*}}")
    if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(pattern) or ()):
        raise FileExistsError(
            f"{path} holds more than earlier output, so it is not replaced"
        )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a path that does not exist yet."""
    fs, hadoop_path = _resolve_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _resolve_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {source} to {target}")


def make_temporary_folder(spark: SparkSession, directory: str) -> Callable[[], None]:
    """Create a new directory that is deleted when the application exits.

    Returns a cleanup callback for deleting it earlier.
    """
    fs, hadoop_path = _resolve_path(spark, directory)
    if fs.exists(hadoop_path):
        raise FileExistsError(directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON object, creating parent directories as needed.

    Dates and decimals are serialized as strings.
    """
    write_bytes(spark, path, json.dumps(document, default=str).encode())


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON object, or return None if the file is missing or partially written.

    A truncated JSON object is never valid JSON, so these files can serve as commit markers.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
