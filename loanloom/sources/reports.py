"""Build report DataFrames from driver-side results, such as scores and imputation values."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_report_df(
    spark: SparkSession, rows: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame with the given schema, looking up each row's values by column name.

    Using Arrow embeds the rows in the query plan, so reading them starts no Python workers.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [{name: row[name] for name in schema.names} for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(arrow_table, schema)
