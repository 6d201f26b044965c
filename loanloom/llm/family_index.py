"""Inverted prefix index that generates candidate family pairs for the Jaccard join."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from loanloom.llm.common import ragged
from loanloom.llm.common.batches import Batches, Columns, map_batches
from loanloom.llm.common.shared_keys import Claims, find_shared_keys
from loanloom.llm.family_table import NO_CLIQUE, read_family
from loanloom.sources.scratch import materialize

MAX_BLOCK_ENTRIES = 4096
_TOKENS_PER_BATCH = 500_000


def candidate_pairs(families: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``family_id``, ``partner_id``) pairs that pass the prefix and position filters.

    Tokens are ordered by ascending frequency. Each token's posting list is split into blocks by
    set size and sorted by the token's position in each set. A probe can skip a block based on its
    first entry, and otherwise reads only the entries whose position still allows a match. Blocks
    from the probe's own clique are excluded.
    """
    entries = materialize(_build_prefix_index(families, threshold))
    size = col("size")
    max_match_size = col("reach")
    # Only the smaller set of a pair needs indexing, so it must allow a match of at least its size.
    postings = entries.filter(max_match_size >= size)
    salt = pmod(xxhash64("family_id"), ceil(col("frequency") / MAX_BLOCK_ENTRIES))
    block_clique = col("clique").alias("shelf")
    blocks = materialize(
        postings.groupBy(
            "token", block_clique, size.alias("block_size"), salt.alias("part")
        ).agg(
            F.max(max_match_size).alias("block_reach"),
            sort_array(collect_list(struct("reach", "family_id")), asc=False).alias(
                "block"
            ),
        )
    )
    probes = entries.join(blocks.select("token", "shelf").distinct(), "token")
    candidate_ids = F.filter("block", lambda entry: entry["reach"] >= size)["family_id"]
    return (
        probes.filter((col("clique") == NO_CLIQUE) | (col("clique") != col("shelf")))
        .join(blocks, ["token", "shelf"])
        .filter(
            (col("block_size") <= least(size, max_match_size))
            & (col("block_reach") >= size)
        )
        .select(
            "family_id", "size", "block_size", explode(candidate_ids).alias("other")
        )
        .filter((col("block_size") < size) | (col("other") < col("family_id")))
        .select(
            least("family_id", "other").alias("family_id"),
            greatest("family_id", "other").alias("partner_id"),
        )
        .distinct()
    )


def _build_prefix_index(families: DataFrame, threshold: Fraction) -> DataFrame:
    def emit_prefix_entries(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            shared = batch["shared"].flatten()
            tokens = shared.field("token").to_numpy()
            offsets = ragged.lengths_to_offsets(
                batch["shared"].value_lengths().to_numpy()
            )
            entries = []
            for row, start, end in zip(batch["family"], offsets, offsets[1:]):
                family = read_family(row)
                indices, sizes, max_match_sizes = family.prefix_entries(
                    tokens[start:end], threshold
                )
                entries.append((start + indices, sizes, max_match_sizes))
            positions, sizes, max_match_sizes = map(np.concatenate, zip(*entries))
            row_ids = ragged.positions_to_row_ids(offsets, positions)
            yield {
                "token": tokens[positions],
                "frequency": shared.field("frequency").take(positions),
                "family_id": batch["family_id"].take(row_ids),
                "clique": batch["clique"].take(row_ids),
                "size": sizes,
                "reach": max_match_sizes,
            }

    shared_tokens = materialize(_find_shared_tokens(families, threshold))
    frequencies = (
        shared_tokens.groupBy("token")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    sorted_tokens = sort_array(collect_list(struct("frequency", "token"))).alias(
        "shared"
    )
    family_tokens = (
        shared_tokens.join(materialize(frequencies), "token")
        .groupBy("family_id")
        .agg(sorted_tokens)
    )
    schema = (
        "token long, frequency long, family_id long, clique long, size long, reach long"
    )
    return map_batches(
        families.join(family_tokens, "family_id"), emit_prefix_entries, schema
    )


def _find_shared_tokens(families: DataFrame, threshold: Fraction) -> DataFrame:
    """Return tokens shared across families, skipping families that share too few to match."""

    def emit_token_keys(batches: Batches) -> Iterator[tuple[Claims, np.ndarray]]:
        for batch in batches:
            for chunk in ragged.bounded_slices(
                batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
            ):
                tokens = [read_family(row).tokens() for row in batch["family"][chunk]]
                owner_ids = np.repeat(
                    batch["family_id"][chunk].to_numpy(), list(map(len, tokens))
                )
                keys = np.concatenate(tokens)
                yield Claims(owner_ids, keys), keys.view(np.uint64)

    total_tokens = families.agg(F.sum("n_tokens")).first()[0] or 0
    shared = find_shared_keys(
        families, emit_token_keys, total_tokens
    ).withColumnRenamed("owner", "family_id")
    has_min_overlap = F.size("keys") >= floor(col("min_size") * float(threshold))
    candidates = shared.join(
        families.select("family_id", "min_size"), "family_id"
    ).filter(has_min_overlap)
    return candidates.select("family_id", explode("keys").alias("token"))
