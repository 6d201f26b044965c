"""Judging the raw lines of delivered CSV files, whose fields are unquoted numbers."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    size,
    split,
    when,
)
from pyspark.sql.types import LongType, StructType

from loanloom.functions.text import DECIMAL_NUMBER, parse_number

ACCEPTED = "accepted"
SKIPPED = "skipped"
# From the narrowest: each type holds every value of the ones before it.
TYPE_NAMES = ("int", "bigint", "double", "string")


def _is_empty_or_header(text: str, columns: Sequence[str]) -> Column:
    return col(text).isin("", ",".join(columns))


def _split_fields(lines: DataFrame, text: str) -> DataFrame:
    """Split each line once. As a plain alias, the split would be copied into every filter."""
    return lines.withColumn("_fields", explode(array(split(text, ","))))


def parse_and_validate_lines(
    lines: DataFrame, schema: StructType, key: str, text: str = "line_text"
) -> DataFrame:
    """Add line_status and the schema's columns, which are null unless the line is accepted.

    The status is the first that applies: 'skipped' for an empty line or a header, 'field_count',
    'bad_number' if a field does not fit its column, 'missing_key' if ``key`` is empty, else
    'accepted'. An empty field is null. ``lines`` may be a stream.
    """
    raw = {name: get("_fields", position) for position, name in enumerate(schema.names)}
    parsed = _split_fields(lines, text).withColumns(
        {field.name: parse_number(raw[field.name], field.dataType) for field in schema}
    )
    unreadable = [(field != "") & isnull(name) for name, field in raw.items()]
    status = (
        when(_is_empty_or_header(text, schema.names), SKIPPED)
        .when(size("_fields") != len(schema), "field_count")
        .when(reduce(operator.or_, unreadable), "bad_number")
        .when(isnull(key), "missing_key")
        .otherwise(ACCEPTED)
    )
    accepted = col("line_status") == ACCEPTED
    return parsed.withColumn("line_status", status).select(
        *lines.columns,
        "line_status",
        *(when(accepted, col(name)).alias(name) for name in raw)
    )


def infer_column_types(
    lines: DataFrame, columns: Sequence[str], by: Sequence[str], text: str = "line_text"
) -> DataFrame:
    """Per ``by`` group and column_name: the narrowest inferred_type, n_values and n_empty.

    Empty lines, headers and lines with another number of fields are left out. A column without
    values, or with one that is no number, is a string.
    """
    fields = (
        _split_fields(lines.filter(~_is_empty_or_header(text, columns)), text)
        .filter(size("_fields") == len(columns))
        .select(*by, posexplode("_fields").alias("position", "field"))
    )
    field = col("field")
    # A cast that overflows is slow, so whether a number fits an int is told from its bigint.
    whole = parse_number(field, LongType())
    width = coalesce(
        (~whole.between(-(2**31), 2**31 - 1)).cast("int"),
        when(field.rlike(DECIMAL_NUMBER), TYPE_NAMES.index("double")),
        when(field != "", TYPE_NAMES.index("string")),
    )
    widest = coalesce(F.max(width), lit(TYPE_NAMES.index("string")))
    return (
        fields.groupBy(*by, "position")
        .agg(
            get(lit(list(columns)), "position").alias("column_name"),
            get(lit(list(TYPE_NAMES)), widest).alias("inferred_type"),
            count_if(field != "").alias("n_values"),
            count_if(field == "").alias("n_empty"),
        )
        .drop("position")
    )
