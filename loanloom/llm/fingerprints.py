"""Document fingerprinting using winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    lit,
    size,
    try_divide,
)

from loanloom.llm.common import ragged
from loanloom.llm.common.batches import make_text_udf
from loanloom.llm.common.hashing import hash_strings, winnow
from loanloom.llm.common.words import code_points

GRAM_SIZE = 16
GUARANTEE_THRESHOLD = 50
# Each character produces a 64-bit hash, so keep slices small enough for these to fit in CPU cache.
_SLICE_BYTES = 128 << 10


def fingerprint(
    text: Column | str, gram_size: int = GRAM_SIZE, guarantee: int = GUARANTEE_THRESHOLD
) -> Column:
    """Return a struct of winnowed ``hashes`` and their zero-based code point ``positions``.

    Selects the minimum rolling hash of ``gram_size`` characters in each window, taking the
    rightmost on ties. Texts with a common substring of ``guarantee`` characters share a hash at
    the same offset within that substring. Shorter texts are hashed whole, and empty or null texts
    produce no hashes.
    """
    if not 1 <= gram_size <= guarantee:
        raise ValueError("gram must lie between 1 and guarantee")

    def winnow_texts(texts: pa.Array) -> pa.Array:
        points, offsets = code_points(texts)
        positions, hashes = winnow(points, offsets, gram_size, guarantee)
        lengths = np.diff(offsets)
        short_rows = np.flatnonzero((lengths > 0) & (lengths < guarantee))
        insert_indices = np.searchsorted(positions, offsets[short_rows])
        positions = np.insert(positions, insert_indices, offsets[short_rows])
        hashes = np.insert(hashes, insert_indices, hash_strings(texts.take(short_rows)))
        row_offsets = np.searchsorted(positions, offsets)
        return ragged.to_struct_array(
            hashes=ragged.to_list_array(hashes.view(np.int64), row_offsets),
            positions=ragged.to_list_array(
                positions - offsets[ragged.offsets_to_row_ids(row_offsets)], row_offsets
            ),
        )

    result_type = "struct<hashes: array<long>, positions: array<int>>"
    return make_text_udf(winnow_texts, result_type, _SLICE_BYTES)(text)


def with_fingerprints(
    docs: DataFrame, gram_size: int = GRAM_SIZE, guarantee: int = GUARANTEE_THRESHOLD
) -> DataFrame:
    """Add a ``fingerprint`` column without a shuffle. Identical texts get the same fingerprint."""
    return docs.withColumn("fingerprint", fingerprint("text", gram_size, guarantee))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    left_hashes = left["hashes"]
    right_hashes = right["hashes"]
    intersection_size = size(array_intersect(left_hashes, right_hashes))
    union_size = size(array_union(left_hashes, right_hashes))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))
