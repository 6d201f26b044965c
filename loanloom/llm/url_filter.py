"""Allow or block URLs by host and path, using a sorted hash index of the rules."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    flatten,
    left,
    lit,
    min_by,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from loanloom.llm.common import ragged
from loanloom.llm.common.frames import temp_column_name, with_struct_fields
from loanloom.llm.kernels.digest_array import DigestArray
from loanloom.shipping import ship_package
from loanloom.sources.scratch import materialize, scratch_folder, write_table

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_OVERHEAD_BYTES = 24


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    unlisted: str = ALLOW,
    max_index_bytes: int = 2 << 30,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match takes precedence,
    with ties going to the longer host. Unmatched URLs get the ``unlisted`` verdict. Duplicate
    rules with conflicting verdicts resolve to ``BLOCK``. Rules without a host or verdict are
    ignored, and a null path matches all paths.

    The host follows the first ``://`` and has A-Z lowercased; the path ends before ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``.

    Spark sorts the rules by their 64-bit xxHash. Each executor memory-maps that index,
    binary-searches it for a batch's candidate hashes and verifies the key strings, so pages are
    not shuffled. Falls back to a join if the rules exceed ``max_index_bytes``.
    """
    rule_table = materialize(_build_rule_table(rules))
    index_bytes, max_depth, max_path_length = rule_table.agg(
        F.sum(octet_length("key") + _RULE_OVERHEAD_BYTES),
        F.max("depth"),
        F.max("path_length"),
    ).first()
    parsed_df = pages.withColumns(
        {
            "host": _ascii_lower(
                regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, 1)
            ),
            "path": regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, 2),
        }
    )
    if index_bytes is None:
        return parsed_df.withColumns(
            {"rule": lit(None).cast("string"), "verdict": lit(unlisted)}
        )
    # The longest path bounds the number of distinct lengths, so take() returns all of them.
    path_lengths = [
        row[0]
        for row in rule_table.select("path_length").distinct().take(max_path_length + 1)
    ]
    candidate_keys = _candidate_rule_keys(max_depth, path_lengths)
    result_df = (
        _match_rules_by_index(parsed_df, candidate_keys, rule_table)
        if index_bytes <= max_index_bytes
        else _match_rules_by_join(parsed_df, candidate_keys, rule_table)
    )
    return result_df.withColumn("verdict", coalesce("verdict", lit(unlisted)))


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _build_rule_table(rules: DataFrame) -> DataFrame:
    path = coalesce("path", lit(""))
    path = when((path == "") | path.startswith("/"), path).otherwise(
        concat(lit("/"), path)
    )
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(concat(lit("a rule has the unknown verdict "), "verdict"))
    )
    return (
        rules.filter((col("host") != "") & col("verdict").isNotNull())
        .groupBy(
            concat(_ascii_lower(col("host")), path).alias("key"),
            size(split("host", r"\.")).alias("depth"),
            F.length(path).alias("path_length"),
        )
        .agg(when(bool_or(verdict == BLOCK), BLOCK).otherwise(ALLOW).alias("value"))
    )


def _candidate_rule_keys(max_depth: int, path_lengths: list[int]) -> Column:
    """Build a row's candidate rule keys (host suffix + path prefix), highest precedence first."""
    host_suffixes = transform(
        sequence(lit(1), lit(max_depth)),
        lambda num_labels: call_function(
            "substring_index", col("host"), lit("."), -num_labels
        ),
    )
    prefix_lengths = F.filter(
        lit(path_lengths), lambda length: length <= F.length("path")
    )

    def build_candidates(host: Column) -> Column:
        return transform(
            prefix_lengths,
            lambda length: struct(
                (F.length(host) + length).alias("length"),
                F.length(host).alias("host_length"),
                concat(host, left("path", length)).alias("key"),
            ),
        )

    return sort_array(
        flatten(transform(array_distinct(host_suffixes), build_candidates)), False
    )["key"]


def _match_rules_by_index(
    parsed_df: DataFrame, candidate_keys: Column, rule_table: DataFrame
) -> DataFrame:
    spark = parsed_df.sparkSession
    ship_package(spark)
    sorted_rules = rule_table.select(
        xxhash64("key").alias("digest"), "key", "value"
    ).orderBy("digest")
    index_paths = sorted(
        write_table(
            sorted_rules, f"{scratch_folder(spark, 'url-rules')}/rows"
        ).inputFiles()
    )
    for path in index_paths:
        spark.sparkContext.addFile(path)
    file_names = [path.rsplit("/", 1)[1] for path in index_paths]

    @arrow_udf("struct<rule: string, verdict: string>")
    def find_best_match(candidates: pa.Array, digests: pa.Array) -> pa.Array:
        index = DigestArray.unpack([Path(SparkFiles.get(name)) for name in file_names])
        digests, offsets = ragged.from_list_array(digests)
        verdicts = pa.array(index.look_up(digests, candidates.flatten()), pa.string())
        match_indices = np.append(np.flatnonzero(verdicts.is_valid()), offsets[-1])
        first_match = match_indices[np.searchsorted(match_indices, offsets[:-1])]
        first_match = pa.array(first_match, mask=first_match >= offsets[1:])
        rules = candidates.flatten().take(first_match)
        return ragged.to_struct_array(rule=rules, verdict=verdicts.take(first_match))

    candidates_col = temp_column_name()
    best_match = find_best_match(
        candidates_col, transform(candidates_col, lambda key: xxhash64(key))
    )
    return with_struct_fields(
        parsed_df.withColumn(candidates_col, candidate_keys), best_match
    ).drop(candidates_col)


def _match_rules_by_join(
    parsed_df: DataFrame, candidate_keys: Column, rule_table: DataFrame
) -> DataFrame:
    join_key = temp_column_name()
    match_col = temp_column_name()
    parsed_df = parsed_df.withColumn(join_key, concat("host", "path"))
    rule = struct(col("key").alias("rule"), col("value").alias("verdict"))
    best_matches = (
        parsed_df.select(join_key, "host", "path")
        .distinct()
        .select(join_key, posexplode(candidate_keys).alias("rank", "key"))
        .join(rule_table, "key")
        .groupBy(join_key)
        .agg(min_by(rule, "rank").alias(match_col))
    )
    joined_df = parsed_df.join(materialize(best_matches), join_key, "left")
    return with_struct_fields(joined_df, col(match_col)).drop(join_key, match_col)
