"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the directory of the auxiliary
tables. All but the last preserve the document schema, so any stage's output can be persisted and
the pipeline resumed from there. Null and empty texts pass every stage and are packed as a single
EOS token.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from loanloom.llm import queries
from loanloom.llm.common.frames import filter_on_derived_columns, ensure_min_partitions
from loanloom.llm.decontamination import find_contamination
from loanloom.llm.jaccard_join import drop_near_duplicates
from loanloom.llm.packing import pack_documents
from loanloom.llm.secret_scan import redact_secrets
from loanloom.session import create_session_builder
from loanloom.sources.scratch import keeps_only_result, materialize
from loanloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    docs = ensure_min_partitions(docs)
    model = queries.build_toxicity_model(spark, docs, sf_dir)
    return filter_on_derived_columns(docs, model.score, col("predicted") == 0)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return filter_on_derived_columns(
        ensure_min_partitions(docs),
        lambda df: find_contamination(df, benchmark_df),
        ~col("contaminated"),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping documents, and recompute ``n_chars`` if present."""
    redacted_df = redact_secrets(ensure_min_partitions(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into 2,048-token sequences and return the segments."""
    return queries.with_checksums(pack_documents(ensure_min_partitions(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline on a directory of tables and write packed segments to a new directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args()
    run(create_session_builder().getOrCreate(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
