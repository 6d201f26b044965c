"""Read and write CSV files with headers, using an RFC 4180 dialect for lossless round trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, replace
from pyspark.sql.types import StructType

from loanloom.sources import files

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the rows that a single task has to read.
MAX_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header, overwriting any previous output.

    Null is written as an empty field and the empty string as a pair of quotes.
    """
    files.check_safe_to_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file, directory or glob pattern into a DataFrame, failing on malformed rows.

    If ``schema`` is omitted, it is inferred in an extra pass over all rows. Otherwise, every
    header must match it.

    Large files are split across tasks unless their fields contain line breaks. ``multiline``
    specifies whether they do; by default this is detected by scanning the raw lines.
    """
    if multiline is None:
        multiline = has_multiline_fields(spark, path)
    reader = (
        spark.read.option("inferSchema", True)
        if schema is None
        else spark.read.schema(schema)
    )
    # Unquoted empty fields are read as null regardless of nullValue. Using a sentinel that never
    # occurs in the data preserves quoted empty fields as empty strings.
    return reader.options(**CSV_OPTIONS).csv(
        path,
        nullValue=uuid.uuid4().hex,
        multiLine=multiline,
        enforceSchema=False,
        mode="FAILFAST",
    )


def has_multiline_fields(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field, indicated by an odd quote count."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()
