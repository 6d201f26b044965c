"""Read the lender's input tables from Parquet or CSV, and export them to CSV."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources import files
from loanloom.sources.scratch import materialize
from loanloom.sources.stage_folder import StageFolder
from loanloom.threads import run_in_parallel

# Tables whose columns are used as features. Payments are only used for counts.
FEATURE_SOURCE_TABLES = (
    "applications",
    "bureau_credits",
    "bureau_balances",
    "prior_applications",
    "pos_balances",
    "card_balances",
)
LENDER_TABLES = (*FEATURE_SOURCE_TABLES, "installment_payments")


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the first existing path in ``data_dir`` among NAME.parquet, NAME.csv and NAME."""
    for suffix in (".parquet", ".csv", ""):
        path = f"{data_dir}/{name}{suffix}"
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds no table {name}")


def read_table(
    spark: SparkSession, data_dir: str, name: str, file_name: str | None = None
) -> DataFrame:
    """Read a table and lowercase its column names.

    Jobs scan feature source tables repeatedly, a few columns at a time, so their CSV files are
    parsed once and materialized as columnar scratch tables.
    """
    path = find_table(spark, data_dir, file_name or name)
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        df = StageFolder(spark, path).read()
        if name in FEATURE_SOURCE_TABLES:
            df = materialize(df)
    return df.toDF(*(column.lower() for column in df.columns))


def read_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = LENDER_TABLES,
    file_names: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read the named tables in parallel. ``file_names`` overrides the file name per table."""

    def load_table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name, (file_names or {}).get(name))

    return dict(zip(names, run_in_parallel(spark, load_table, names)))


def get_table_metadata(
    spark: SparkSession, data_dir: str, file_names: Mapping[str, str] | None = None
) -> dict[str, list]:
    """Return the path, size and modification time of each input table, for change detection."""
    resolved_names = {
        name: (file_names or {}).get(name, name) for name in LENDER_TABLES
    }
    paths = {
        name: find_table(spark, data_dir, resolved_names[name])
        for name in LENDER_TABLES
    }
    return {
        name: [
            path,
            files.get_size_in_bytes(spark, path),
            files.get_modification_time(spark, path),
        ]
        for name, path in paths.items()
    }


def export_csv(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each table to a CSV directory of the same name, readable by ``read_tables``."""
    run_in_parallel(
        spark,
        lambda name: StageFolder(spark, f"{output_dir}/{name}").write(tables[name]),
        tables,
    )
