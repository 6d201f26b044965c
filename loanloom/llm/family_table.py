"""Group highly similar shingle sets into families for the Jaccard join.

Sets are bucketed by a shared shingle, and buckets are split into tiles with a bounded number of
shingles. If a bucket spans several tiles, its pivot set is replicated to each one. Jaccard distance
is a metric, so all sets within half the maximum distance of the pivot are linked to each other
and form a clique.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, desc, explode, greatest, lit, struct

from loanloom.llm.common import ragged
from loanloom.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    slice_text_batches,
)
from loanloom.llm.common.frames import broadcast_if_small
from loanloom.llm.common.shingles import SimilaritySettings, shingle_sets
from loanloom.llm.kernels.families import MAX_MEMBERS, Family, group_similar
from loanloom.sources.scratch import materialize

NO_CLIQUE = -1
TILE_SHINGLES = 1 << 20
_TILE_BYTES = 8 << 20
_FAMILY_SCHEMA = (
    "family_id long, clique long, min_size long, n_tokens long, family struct<set_ids: array<long>,"
    " copies: array<long>, leader: array<long>, changes: array<array<long>>>"
)


def read_family(row: pa.StructScalar) -> Family:
    """Deserialize a family from a struct with ``leader`` and ``changes`` fields."""
    return Family(
        row["leader"].values.to_numpy(), *ragged.from_list_array(row["changes"].values)
    )


def build_family_table(
    texts: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return one row per family of ``sets``, joining to ``texts`` on ``text_key``."""
    numerator, denominator = ((1 + similarity.fraction) / 2).as_integer_ratio()

    def is_near_pivot(shingle_set: np.ndarray, pivot: np.ndarray) -> bool:
        return ragged.isin_sorted(shingle_set, pivot).sum() * (
            numerator + denominator
        ) >= numerator * (len(shingle_set) + len(pivot))

    def build_families(batches: Batches) -> Iterator[Columns]:
        pivot_tile = pivot_id = pivot = None
        for batch in slice_text_batches(batches, _TILE_BYTES):
            shingles = shingle_sets(batch["text"], similarity.shingle)
            tiles, groups = batch["tile"].to_numpy(), []
            for start, end in pairwise(ragged.run_offsets(tiles).tolist()):
                rows, cliques = np.arange(start, end), np.full(end - start, NO_CLIQUE)
                if batch["visiting"][start].as_py():
                    pivot_tile, pivot_id, pivot = (
                        tiles[start],
                        batch["set_id"][start],
                        shingles[start],
                    )
                    rows, cliques = rows[1:], cliques[1:]
                if tiles[start] == pivot_tile:
                    cliques[[is_near_pivot(shingles[row], pivot) for row in rows]] = (
                        pivot_id.as_py()
                    )
                for clique in set(cliques.tolist()):
                    clique_rows = rows[cliques == clique]
                    similar_groups = group_similar(
                        [shingles[row] for row in clique_rows]
                    )
                    groups += [(clique, clique_rows[group]) for group in similar_groups]
            if groups:
                yield _build_family_rows(batch, shingles, *zip(*groups))

    text_keys = broadcast_if_small(sets.select("text_key"))
    matched_texts = texts.select("text_key", "text").join(
        text_keys, "text_key", "left_semi"
    )
    assignments = sets.select("set_id", "copies", "text_key").join(
        _assign_tiles(sets), "set_id"
    )
    tiled_texts = (
        matched_texts.dropDuplicates(["text_key"])
        .join(assignments, "text_key")
        .drop("text_key")
    )
    sorted_texts = tiled_texts.repartition("tile").sortWithinPartitions(
        "tile", desc("visiting"), "set_id"
    )
    return map_batches(sorted_texts, build_families, _FAMILY_SCHEMA)


def _assign_tiles(sets: DataFrame) -> DataFrame:
    """Assign each ``set_id`` to a ``tile``, adding pivot replicas flagged as ``visiting``.

    Each set is bucketed by the most globally frequent of its candidate keys (``votes``). A bucket's
    pivot is its most representative set: the one with the fewest shingles unique to it.
    """
    candidate_keys = sets.select(
        "set_id", "n_shingles", "n_unique", explode("votes").alias("place")
    )
    key_counts = materialize(candidate_keys.groupBy("place").count())
    bucket_key = F.max(struct("count", "place"))["place"].alias("place")
    bucketed_sets = (
        candidate_keys.join(key_counts, "place")
        .groupBy("set_id", "n_shingles", "n_unique")
        .agg(bucket_key)
    )
    bucketed_sets = materialize(bucketed_sets)
    set_weight = greatest("n_shingles", lit(TILE_SHINGLES // MAX_MEMBERS))
    buckets = materialize(
        bucketed_sets.groupBy("place").agg(
            ceil(F.sum(set_weight) / TILE_SHINGLES).alias("tiles"),
            F.min(struct("n_unique", "set_id"))["set_id"].alias("pivot"),
        )
    )
    members = bucketed_sets.join(buckets, "place").selectExpr(
        "set_id", "place", "pmod(xxhash64(set_id), tiles) AS part", "false AS visiting"
    )
    pivots = buckets.filter("tiles > 1").selectExpr(
        "pivot", "place", "explode(sequence(0, tiles - 1))", "true"
    )
    return members.union(pivots).selectExpr(
        "set_id", "xxhash64(place, part) AS tile", "visiting"
    )


def _build_family_rows(
    batch: pa.RecordBatch,
    shingles: list[np.ndarray],
    cliques: Sequence[int],
    groups: Sequence,
) -> Columns:
    families = [Family.of([shingles[row] for row in group]) for group in groups]
    set_ids = batch["set_id"].to_numpy()
    copies = batch["copies"].to_numpy()
    return {
        "family_id": [set_ids[group[0]] for group in groups],
        "clique": list(cliques),
        "min_size": [family.sizes.min() for family in families],
        "n_tokens": [len(family.leader) + len(family.changes) for family in families],
        "family": ragged.to_struct_array(
            set_ids=pa.array([set_ids[group] for group in groups]),
            copies=pa.array([copies[group] for group in groups]),
            leader=pa.array([family.leader for family in families]),
            changes=pa.array(
                [np.split(family.changes, family.offsets[1:-1]) for family in families]
            ),
        ),
    }
