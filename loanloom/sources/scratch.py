"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = Path(tempfile.gettempdir(), f"loanloom-{uuid.uuid4().hex}").as_uri()
    files.make_temporary_folder(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _make_scratch_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    scratch_dir = _make_scratch_path(spark, prefix)
    files.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table to avoid recomputing it in plans that reuse it.

    Unlike a cache, the table survives executor loss and gives the optimizer accurate size
    statistics. It is deleted when the enclosing ``scratch_scope`` exits, or on application exit
    if there is no scope.
    """
    return _materialize(df, _scope.get())


def _materialize(df: DataFrame, scope: ExitStack | None) -> DataFrame:
    scratch_dir = _make_scratch_path(df.sparkSession, "table")
    cleanup = files.make_temporary_folder(df.sparkSession, scratch_dir)
    if scope is not None:
        scope.callback(cleanup)
    return write_table(df, f"{scratch_dir}/rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created by ``materialize`` within this context."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def keeps_only_result(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch tables."""

    @wraps(func)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        outer_scope = _scope.get()
        with scratch_scope():
            return _materialize(func(*args, **kwargs), outer_scope)

    return wrapper


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the SparkContext's checkpoint directory if it is not already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage, preserving its partitions and row order."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and return the written table."""
    files.check_safe_to_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
