"""Queries that run each operator on a full table in a folder, replacing large outputs with hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from loanloom.llm.common.frames import ensure_min_partitions
from loanloom.llm.decontamination import find_contamination
from loanloom.llm.fingerprints import with_fingerprints
from loanloom.llm.jaccard_join import link_documents
from loanloom.llm.language_id import train_language_identifier
from loanloom.llm.language_model import train_language_model
from loanloom.llm.packing import pack_documents
from loanloom.llm.substring_dedup import remove_duplicate_passages
from loanloom.llm.toxicity import ToxicityModel, train_toxicity_model
from loanloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from loanloom.sources.reports import create_report_df
from loanloom.sources.tables import read_table

URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use all cores."""
    return ensure_min_partitions(read_table(spark, folder, "documents"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so that readers can verify them."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "ids",
    )


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return with_checksums(pack_documents(read_documents(spark, folder))).drop("ids")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return unigram and HMM scores per document. One of seven folds is held out of training."""
    docs = read_documents(spark, folder)
    held_out = in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.frequent.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's longest match in ``URL_RULES`` and its verdict, defaulting to allow."""
    rules = create_report_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = apply_url_rules(read_table(spark, folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark: words and items matched."""
    contamination = find_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    item_ids = array_distinct(array_compact(col("leaks.item_id").cast("array<string>")))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(sort_array(item_ids), ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 13-word passages; return each document's word counts and remaining-text hash."""
    return remove_duplicate_passages(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One of three folds is held out of training."""
    docs = read_documents(spark, folder)
    held_out = in_fold(1, 3)
    predictions = train_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return link_documents(read_documents(spark, folder))


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Train a toxicity model on the folder's ``labels`` table, holding out one of five folds."""
    return train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~in_fold(0, 5))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = read_documents(spark, folder)
    scored = build_toxicity_model(spark, docs, folder).score(docs)
    held_out = in_fold(0, 5).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "n_matches")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's winnowed hashes and their positions."""
    return with_fingerprints(read_documents(spark, folder)).select(
        "doc_id", "fingerprint.*"
    )
