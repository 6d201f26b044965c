import os
import pickle
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from loanloom.session import create_session_builder
from loanloom.sources.reports import create_report_df
from tests import made_up_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        create_session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -Xms2g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a DataFrame factory taking a schema and rows; single-column rows may be scalars."""

    def create_df(schema: str, rows) -> DataFrame:
        column_names = StructType.fromDDL(schema).names
        tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
        return create_report_df(
            spark, (dict(zip(column_names, row)) for row in tuples), schema
        )

    return create_df


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session config for the duration of one test."""
    original_config = {}

    def set_config(overrides: dict) -> None:
        for key, value in overrides.items():
            original_config.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_config
    for key, value in original_config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def collected(monkeypatch) -> list[int]:
    """Record the pickled size in bytes of each ``RDD.collect`` result during one test."""
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd: RDD) -> list:
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


@pytest.fixture(scope="session")
def wide_rows(spark) -> DataFrame:
    """Return a synthetic feature table large enough for two partitions."""
    noise, *features = (pmod(xxhash64("id", lit(salt)), 100) for salt in range(61))
    return spark.range(9000).select(
        col("id").alias("sk_id_curr"),
        (features[0] + features[1] + noise > 155).cast("int").alias("target"),
        *(feature.alias(f"f{i}") for i, feature in enumerate(features)),
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    made_up_tables.write_edge_case_tables(Path(small_dir), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def obvious_dir(small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("obvious")
    made_up_tables.write_separable_tables(Path(small_dir), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    made_up_tables.write_empty_tables(Path(small_dir), data_dir)
    return str(data_dir)
