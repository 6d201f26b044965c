"""Detect benchmark contamination in training documents using winnowing."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from loanloom.llm.common import ragged
from loanloom.llm.common.batches import make_text_udf
from loanloom.llm.common.frames import temp_column_name, with_struct_fields
from loanloom.llm.common.hashing import mix64, winnow
from loanloom.llm.common.words import ascii_except, split_words
from loanloom.sources.scratch import materialize

SEPARATORS = ascii_except("0123456789abcdefghijklmnopqrstuvwxyz")
_ITEM_OVERHEAD_BYTES = 16
_HITS_PER_BATCH = 500_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram_size: int = 6,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Flag spans in ``docs`` that match at least ``window`` consecutive words of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items shorter than ``window`` must
    match in full. ASCII letters are lowercased, and words are split on non-alphanumeric ASCII
    characters. Both sides are fingerprinted with the minimum ``gram_size``-word hash in each
    window. Matching fingerprints are then verified and extended word by word, so no match is
    missed and hash collisions cause no false positives.

    Adds ``n_words``, ``leaks`` (spans of ``start``, ``end`` and ``item_id``, as zero-based word
    offsets, end exclusive), ``n_hit`` (words covered by any span) and ``contaminated``. Null and
    empty texts have no words. Duplicate documents are preserved, and duplicate items or items
    with a null ID are matched like any other.

    The benchmark fingerprints are broadcast to avoid shuffling documents. A benchmark larger than
    ``block_bytes`` is split into blocks of about that size, with one pass over ``docs`` per block.
    """
    if not 1 <= gram_size <= window:
        raise ValueError("gram must lie between 1 and window")
    items = (
        benchmark.select("item_id", "text").filter(col("text").isNotNull()).distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    searches = (
        _match_benchmark_items(items.filter(block_id == i), window, gram_size)
        for i in range(n_blocks)
    )

    result = with_struct_fields(docs, next(searches))
    if n_blocks > 1:
        result = _apply_remaining_searches(result, docs, searches)
    result = result.withColumn("leaks", sort_array(array_distinct("leaks")))
    return result.withColumns(
        {"n_hit": _covered_length(col("leaks")), "contaminated": size("leaks") > 0}
    )


def _match_benchmark_items(items: DataFrame, window: int, gram_size: int) -> Column:
    index = items.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items.toArrow(), window, gram_size)
    )

    def search_items(texts: pa.Array) -> pa.Array:
        return index.value.search(texts)

    id_type = items.schema["item_id"].dataType.simpleString()
    leak_type = f"struct<start: long, end: long, item_id: {id_type}>"
    return make_text_udf(
        search_items, f"struct<n_words: long, leaks: array<{leak_type}>>"
    )("text")


def _apply_remaining_searches(
    result: DataFrame, docs: DataFrame, searches: Iterator[Column]
) -> DataFrame:
    """Run the remaining searches sequentially so each task holds only one block at a time."""
    key_col = temp_column_name()
    leaks_col = temp_column_name()
    digest = sha2("text", 256)
    block_matches = (
        docs.select(digest.alias(key_col), search["leaks"].alias(leaks_col)).filter(
            size(leaks_col) > 0
        )
        for search in searches
    )
    extra_leaks = reduce(
        DataFrame.union, (materialize(df.distinct()) for df in block_matches)
    )
    extra_leaks = materialize(
        extra_leaks.groupBy(key_col).agg(
            flatten(collect_list(leaks_col)).alias(leaks_col)
        )
    )
    joined = result.join(extra_leaks, digest == col(key_col), "left")
    return joined.withColumn(
        "leaks", coalesce(concat("leaks", leaks_col), "leaks")
    ).drop(key_col, leaks_col)


def _covered_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, which must be sorted by start."""

    def add_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        total = acc["total"] + end - greatest(acc["end"], span["start"])
        return struct(total.alias("total"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("total"), zero.alias("end")), add_span)[
        "total"
    ]


class _BenchmarkIndex:
    """Dictionary-encoded benchmark items and their fingerprints, sorted by hash."""

    def __init__(self, items: pa.Table, window: int, gram_size: int):
        words = split_words(items["text"].combine_chunks(), SEPARATORS, lower=True)
        self.ids = items["item_id"].combine_chunks()
        self.offsets = words.offsets
        self.gram = gram_size
        self.vocabulary, self.codes = words.coded()
        # Items shorter than the window use their own length as the winnowing guarantee threshold.
        lengths = np.minimum(words.counts, window)
        self.prints = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            positions, hashes = self._winnow(self.codes, self.offsets, length)
            indices = np.flatnonzero(
                lengths[ragged.positions_to_row_ids(self.offsets, positions)] == length
            )
            indices = indices[np.argsort(hashes[indices])]
            self.prints[length] = positions[indices], hashes[indices]

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count and contaminated spans for each text."""
        words = split_words(texts, SEPARATORS, lower=True)
        token_ids = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        # Shift each item's spans into a disjoint range so spans from different items never merge.
        stride = len(token_ids) + 1
        starts = ends = np.empty(0, np.int64)
        for length in self.prints:
            for text_pos, item_pos in self._hits(token_ids, words.offsets, length):
                hit_starts, hit_ends = self._extend(
                    token_ids, words.offsets, text_pos, item_pos, length
                )
                is_match = hit_ends - hit_starts >= length
                shift = (
                    ragged.positions_to_row_ids(self.offsets, item_pos[is_match])
                    * stride
                )
                starts, ends = ragged.merge_spans(
                    np.append(starts, hit_starts[is_match] + shift),
                    np.append(ends, hit_ends[is_match] + shift),
                )
        order = np.argsort(starts % stride)
        item_rows = starts[order] // stride
        starts = starts[order] % stride
        ends = ends[order] % stride
        row_offsets = np.searchsorted(starts, words.offsets)
        text_starts = words.offsets[ragged.offsets_to_row_ids(row_offsets)]
        item_ids = self.ids.take(item_rows)
        spans = ragged.to_struct_array(
            start=starts - text_starts, end=ends - text_starts, item_id=item_ids
        )
        return ragged.to_struct_array(
            n_words=words.counts, leaks=ragged.to_list_array(spans, row_offsets)
        )

    def _winnow(
        self, token_ids: np.ndarray, offsets: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return winnow(
            mix64(token_ids.astype(np.uint64)), offsets, min(self.gram, length), length
        )

    def _hits(
        self, token_ids: np.ndarray, offsets: np.ndarray, length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of matching fingerprints in bounded batches."""
        text_pos, text_hashes = self._winnow(token_ids, offsets, length)
        item_pos, item_hashes = self.prints[length]
        has_match = ragged.isin_sorted(text_hashes, item_hashes)
        text_pos = text_pos[has_match]
        text_hashes = text_hashes[has_match]
        starts = np.searchsorted(item_hashes, text_hashes)
        counts = np.searchsorted(item_hashes, text_hashes, side="right") - starts
        for chunk in ragged.bounded_slices(counts, _HITS_PER_BATCH):
            match_indices = ragged.concat_ranges(starts[chunk], counts[chunk])
            yield np.repeat(text_pos[chunk], counts[chunk]), item_pos[match_indices]

    def _extend(
        self,
        token_ids: np.ndarray,
        offsets: np.ndarray,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
        max_words: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching span around each hit, up to ``max_words`` in each direction."""

        def count_matching_words(limits: np.ndarray, steps: range) -> np.ndarray:
            counts = np.zeros(len(text_pos), np.int64)
            active = np.arange(len(text_pos))
            for i, step in enumerate(steps):
                active = active[limits[active] > i]
                active = active[
                    token_ids[text_pos[active] + step]
                    == self.codes[item_pos[active] + step]
                ]
                counts[active] += 1
            return counts

        text_rows = ragged.positions_to_row_ids(offsets, text_pos)
        item_rows = ragged.positions_to_row_ids(self.offsets, item_pos)
        max_before = np.minimum(
            text_pos - offsets[text_rows], item_pos - self.offsets[item_rows]
        )
        max_after = np.minimum(
            offsets[text_rows + 1] - text_pos, self.offsets[item_rows + 1] - item_pos
        )
        return text_pos - count_matching_words(
            max_before, range(-1, -max_words, -1)
        ), text_pos + count_matching_words(max_after, range(max_words))
