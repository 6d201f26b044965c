"""Exact Jaccard similarity self-join on word shingles, using set relations to share work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join"
(2017): posting lists are skipped block by block, and a set's matches are computed incrementally
from those of a highly similar set.

1. Deduplicate identical shingle sets.
2. Prune sets with too many unique shingles to meet the threshold. In most corpora this removes
   most sets, and their texts are never shuffled.
3. Group the remaining sets into bounded families of highly similar sets; see ``family_table``.
4. Generate candidate family pairs from the prefix index; see ``family_index``.
5. Derive the overlaps within each family and candidate pair from the leaders' overlaps. Emit a
   link count and one connectivity edge per member instead of every matching pair.

Exact duplicates, and near-duplicates that form a clique, take linear time at any group size. Less
similar duplicates must be compared pairwise to count their links, in blocks of about 1,000 by
1,000 distributed across tasks.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    inline,
    isnotnull,
    lit,
    md5,
    monotonically_increasing_id,
    size,
    unhex,
)

from loanloom.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    slice_text_batches,
)
from loanloom.llm.common.components import connected_components
from loanloom.llm.common.frames import broadcast_if_small, temp_column_name
from loanloom.llm.common.shared_keys import Claims, find_shared_keys
from loanloom.llm.common.shingles import SimilaritySettings, shingle_sets
from loanloom.llm.family_index import candidate_pairs
from loanloom.llm.family_table import NO_CLIQUE, build_family_table, read_family
from loanloom.llm.kernels.families import find_component_roots
from loanloom.sources.scratch import keeps_only_result, materialize

# Number of shingles per set used as candidate bucket keys for co-locating similar sets.
NUM_VOTES = 4


@keeps_only_result
def link_documents(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per input row with only these columns:

    - ``doc_id``, and ``n_shingles``, the size of the document's shingle set;
    - ``component_id``, the minimum ``doc_id`` in its connected component;
    - ``n_links``, the number of other rows it matches, including exact duplicates.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than the
    shingle size produces a single shingle. Null and empty texts never match. Rows are identified
    by their text, so IDs need not be unique. Rows with null IDs are included, but ``component_id``
    is null only if every ID in the component is. Shingles are compared by 64-bit hashes, and sets
    by 128-bit hashes.
    """
    return _assign_components(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each component found by ``link_documents``.

    All columns and all unmatched rows are preserved. If rows tie on that ID, only one is kept.
    """
    key_col = temp_column_name()
    keep_col = temp_column_name()
    duplicate_keys = broadcast_if_small(
        _find_duplicate_row_keys(docs, similarity).toDF(key_col, keep_col)
    )
    keyed_docs = docs.withColumn(key_col, _row_key(_text_key()))
    deduplicated = keyed_docs.join(
        duplicate_keys.filter(col(keep_col)), key_col, "left_semi"
    ).dropDuplicates([key_col])
    return (
        keyed_docs.join(duplicate_keys, key_col, "left_anti")
        .union(deduplicated)
        .drop(key_col)
    )


def _text_key() -> Column:
    return unhex(md5(coalesce("text", lit(""))))


def _row_key(text_key: Column) -> Column:
    return concat(text_key, concat_ws("", col("doc_id").cast("string")).cast("binary"))


@keeps_only_result
def _find_duplicate_row_keys(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return duplicate row keys with a flag: true to keep one row, false to drop them all."""
    linked = _assign_components(docs, similarity).filter("n_links > 0")
    row_counts = linked.groupBy("root", "doc_id", "component_id", "text_key").count()
    row_counts = materialize(row_counts.withColumn("key", _row_key(col("text_key"))))
    canonical_keys = (
        row_counts.filter("doc_id <=> component_id")
        .groupBy("root")
        .agg(F.min("key").alias("key"))
    )
    flagged = row_counts.join(
        canonical_keys.select("key", lit(True).alias("stays")), "key", "left"
    )
    return flagged.filter("stays IS NULL OR count > 1").select(
        "key", isnotnull("stays")
    )


def _assign_components(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"), _text_key().alias("text_key"), "text"
    )
    metadata = materialize(_compute_set_metadata(texts, similarity))
    sets = materialize(_find_candidate_sets(texts, metadata, similarity))
    families = materialize(
        build_family_table(texts, sets.filter("searched"), similarity)
    )
    links = materialize(_compute_links(families, similarity.fraction))

    roots = connected_components(links.select("set_id", "linked_to")).toDF(
        "set_id", "root"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    sets = sets.join(roots, "set_id", "left").join(link_counts, "set_id", "left")
    sets = materialize(
        sets.select(
            "digest",
            "first_id",
            coalesce("root", "set_id").alias("root"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    component_ids = materialize(
        sets.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return metadata.join(
        sets.join(component_ids, "root"), "digest", "left"
    ).withColumns(
        {
            "component_id": coalesce("component_id", "doc_id"),
            "n_links": coalesce("n_links", lit(0)),
        }
    )


def _hash_owner_ids(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64, len(sets)).view(
        np.int64
    )


def _compute_set_metadata(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def compute_metadata(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(batch["text"], similarity.shingle)
            yield {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "digest": list(map(xxhash.xxh3_128_digest, sets)),
                "owner": _hash_owner_ids(sets),
                "n_shingles": list(map(len, sets)),
                "n_prefix": [
                    len(similarity.long_prefix(shingles)) for shingles in sets
                ],
            }

    schema = "doc_id long, text_key binary, digest binary, owner long, n_shingles long, n_prefix long"
    return map_batches(texts, compute_metadata, schema)


def _find_candidate_sets(
    texts: DataFrame, metadata: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the distinct sets that have duplicates or may match another set (``searched``)."""

    def emit_prefix_keys(batches: Batches) -> Iterator[tuple[Claims, np.ndarray]]:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(batch["text"], similarity.shingle)
            prefixes = list(map(similarity.long_prefix, sets))
            keys = np.concatenate(prefixes)
            owner_ids = np.repeat(_hash_owner_ids(sets), list(map(len, prefixes)))
            yield Claims(owner_ids, keys), keys.view(np.uint64)

    total_keys = metadata.agg(F.sum("n_prefix")).first()[0] or 0
    shared = find_shared_keys(
        texts.select("text"), emit_prefix_keys, total_keys
    ).select(
        "owner",
        size("keys").alias("n_shared"),
        F.slice("keys", 1, NUM_VOTES).alias("votes"),
    )
    sets = (
        metadata.filter("n_shingles > 0")
        .groupBy("digest", "owner", "n_shingles", "n_prefix")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min("text_key").alias("text_key"),
        )
    )
    n_unique = col("n_prefix") - coalesce("n_shared", lit(0))
    numerator, denominator = similarity.fraction.as_integer_ratio()
    can_match = (col("n_shingles") - n_unique) * denominator >= col(
        "n_shingles"
    ) * numerator
    return (
        sets.join(shared, "owner", "left")
        .withColumns({"n_unique": n_unique, "searched": can_match})
        .withColumn("votes", coalesce("votes", array("owner")))
        .filter("searched OR copies > 1")
        .withColumn("set_id", monotonically_increasing_id())
    )


def _compute_links(families: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``set_id``, ``linked_to``) edges, each with a partial ``n_links`` count."""

    def verify_candidates(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            links = [
                _compare_families(*pair, threshold)
                for pair in zip(batch["family"], batch["partner"])
            ]
            yield dict(zip(("set_id", "linked_to", "n_links"), np.hstack(links)))

    family_lookup = families.select("family_id", "family")
    pairs = candidate_pairs(families, threshold).join(family_lookup, "family_id")
    pairs = pairs.join(
        family_lookup.toDF("partner_id", "partner"), "partner_id"
    ).select("family", "partner")
    non_clique_families = families.filter(
        (col("clique") == NO_CLIQUE) & (size("family.set_ids") > 1)
    )
    candidates = pairs.unionByName(
        non_clique_families.select("family"), allowMissingColumns=True
    )
    verified_links = map_batches(
        candidates, verify_candidates, "set_id long, linked_to long, n_links long"
    )
    return verified_links.union(_compute_clique_links(families))


def _compute_clique_links(families: DataFrame) -> DataFrame:
    """Count the links within each clique. All members match, so no comparisons are needed."""
    member_cols = inline(arrays_zip("family.set_ids", "family.copies")).alias(
        "set_id", "copies"
    )
    members = families.filter(col("clique") != NO_CLIQUE).select("clique", member_cols)
    totals = materialize(members.groupBy("clique").agg(F.sum("copies").alias("total")))
    return members.join(totals, "clique").selectExpr(
        "set_id", "clique", "total - copies"
    )


def _compare_families(
    family: pa.StructScalar, partner: pa.StructScalar, threshold: Fraction
) -> np.ndarray:
    """Compute the links between two families, or within ``family`` if ``partner`` is null."""
    rows = [family, partner] if partner.is_valid else [family]
    families = list(map(read_family, rows))
    left, right = np.nonzero(families[0].links(families[-1], threshold))
    if partner.is_valid:
        right = right + len(families[0].sizes)
    else:
        left, right = left[left < right], right[left < right]
    if not len(left):
        return np.empty((3, 0), np.int64)
    set_ids, copies = (
        np.concatenate([row[field].values.to_numpy() for row in rows])
        for field in ("set_ids", "copies")
    )
    n_links = np.bincount(left, copies[right], len(copies))
    n_links += np.bincount(right, copies[left], len(copies))
    links = np.array(
        [set_ids, find_component_roots(set_ids, left, right), n_links.astype(np.int64)]
    )
    return links[:, n_links > 0]
