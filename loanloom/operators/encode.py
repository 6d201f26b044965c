"""Encode categorical string columns as integer codes ordered by frequency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    map_from_arrays,
    octet_length,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType

from loanloom.functions.values import named
from loanloom.operators.columns import get_columns_by_type
from loanloom.operators.joins import join_lookup_table
from loanloom.operators.ranking import add_row_numbers
from loanloom.sources import files
from loanloom.sources.reports import create_report_df
from loanloom.sources.scratch import write_table

CODE_SUFFIX = "_indexed"
ENTRY_SCHEMA = "column_name string, category string, code int, n_rows bigint"

# Low-cardinality columns with short values are encoded with a map literal to avoid a join.
MAX_INLINE_CATEGORIES = 40
MAX_INLINE_CATEGORY_BYTES = 200
# Total broadcast budget for a table's larger dictionaries. Any that don't fit use a shuffle join.
MAX_BROADCAST_BYTES = 32 << 20
BYTES_PER_ENTRY = 48


class CategoryDictionary:
    """Category-to-code mappings for a table's string columns.

    Each column's categories are indexed from 0 by descending frequency, with ties broken by code
    point order. Null and unseen values are encoded as the number of categories. The entries are
    kept in a DataFrame, so there is no limit on a column's cardinality.
    """

    def __init__(self, columns: Sequence[str], entries: DataFrame):
        self.columns = list(columns)
        self.entries = entries
        self._summaries: dict[str, Row] | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, cols: Sequence[str] | None = None
    ) -> "CategoryDictionary":
        """Fit the mappings for ``cols`` (all string columns by default) in one pass."""
        cols = get_columns_by_type(df, StringType) if cols is None else cols
        if not cols:
            return cls([], create_report_df(df.sparkSession, [], ENTRY_SCHEMA))
        counts = (
            df.unpivot([], list(map(named, cols)), "column_name", "category")
            .dropna()
            .groupBy("column_name", "category")
            .agg(count("*").alias("n_rows"))
        )
        ranked_df = add_row_numbers(
            counts, [desc("n_rows"), "category"], "code", by=["column_name"]
        )
        code = col("code").cast("int")
        return cls(cols, ranked_df.select("column_name", "category", code, "n_rows"))

    def transform(
        self, df: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Replace each fitted column NAME with an int column NAME_indexed, appended at the end."""
        output_cols = [name + CODE_SUFFIX for name in self.columns]
        if collisions := sorted(set(output_cols) & set(df.columns)):
            raise ValueError(f"the table already has the columns {collisions}")
        encoded_df, code_exprs = df, []
        for name, output_col in zip(self.columns, output_cols):
            summary = self._summary(name)
            if summary.size == 0:
                code = lit(None)
            elif summary.size == len(summary.inline):
                categories, codes = map(
                    list, zip(*sorted(summary.inline, key=lambda e: e.code))
                )
                code_map = map_from_arrays(lit(categories), lit(codes))
                code = try_element_at(code_map, named(name))
            else:
                use_broadcast = summary.bytes <= broadcast_bytes
                broadcast_bytes -= summary.bytes if use_broadcast else 0
                encoded_df = self._join_codes(
                    encoded_df, name, output_col, use_broadcast
                )
                code = named(output_col)
            code_exprs.append(coalesce(code, lit(summary.size)).alias(output_col))
        return encoded_df.select(
            *map(named, get_columns_by_type(df, exclude=self.columns)), *code_exprs
        )

    def save(self, path: str) -> None:
        """Save the dictionary to ``path``, overwriting any existing one."""
        write_table(self.entries, path)
        spark = self.entries.sparkSession
        files.write_json(spark, f"{path}/_columns.json", {"columns": self.columns})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryDictionary":
        """Load a saved dictionary from ``path``."""
        metadata = files.read_json(spark, f"{path}/_columns.json")
        if metadata is None:
            raise FileNotFoundError(f"{path} holds no complete category dictionary")
        return cls(metadata["columns"], spark.read.schema(ENTRY_SCHEMA).parquet(path))

    def _join_codes(
        self, df: DataFrame, name: str, output_col: str, use_broadcast: bool
    ) -> DataFrame:
        lookup_df = self.entries.filter(col("column_name") == name).select(
            col("category").alias("_category"), col("code").alias(output_col)
        )
        keyed_df = df.withColumn("_category", named(name))
        if use_broadcast:
            return keyed_df.join(broadcast(lookup_df), "_category", "left")
        return join_lookup_table(keyed_df, lookup_df, "_category")

    def _summary(self, name: str) -> Row:
        """Return a column's cardinality, dictionary size in bytes and inlinable entries."""
        if self._summaries is None:
            length = octet_length("category")
            can_inline = (col("code") < MAX_INLINE_CATEGORIES) & (
                length <= MAX_INLINE_CATEGORY_BYTES
            )
            summaries = self.entries.groupBy("column_name").agg(
                count("*").alias("size"),
                F.sum(length + BYTES_PER_ENTRY).alias("bytes"),
                collect_list(when(can_inline, struct("category", "code"))).alias(
                    "inline"
                ),
            )
            self._summaries = {row.column_name: row for row in summaries.collect()}
        return self._summaries.get(name, Row(size=0))


def index_strings(
    df: DataFrame, cols: Sequence[str] | None = None
) -> tuple[DataFrame, CategoryDictionary]:
    """Index string columns by frequency and return the encoded DataFrame and fitted dictionary."""
    dictionary = CategoryDictionary.fit(df, cols)
    return dictionary.transform(df), dictionary
