"""Deduplicate passages across documents using recompression, keeping the earliest occurrence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanloom.llm.common import ragged
from loanloom.llm.common.batches import Batches, make_text_udf, slice_text_batches
from loanloom.llm.common.frames import (
    temp_column_name,
    total_text_bytes,
    with_struct_fields,
)
from loanloom.llm.common.hashing import BASE, SECONDARY_BASE, rolling_hashes
from loanloom.llm.common.shared_keys import Claims, find_shared_keys
from loanloom.llm.common.words import split_words
from loanloom.llm.kernels.recompression import anchors

# Roughly one new anchor every four words. This estimate is only used to size shuffle buckets.
_BYTES_PER_KEY = 24
_RESULT_SCHEMA = (
    "struct<n_words: long, n_removed: long, removed: array<struct<start: long, end: long>>,"
    " kept_text: string>"
)


def remove_duplicate_passages(docs: DataFrame, window_size: int = 13) -> DataFrame:
    """Remove every ``window_size``-word span that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, so the first copy of a passage is always kept, as are repeats within a
    single document.

    1. Recompression assigns each window an anchor: a high-level symbol shared by every copy of
       the window. The first shuffle finds anchors that occur in multiple documents.
    2. Only windows with those anchors are verified, by hashing all their words. A second shuffle
       finds the first document that contains each window.
    3. The window's words are removed from the other documents.

    Adds ``n_words``, ``n_removed``, ``removed`` (spans of zero-based ``start`` and exclusive
    ``end`` word offsets) and ``kept_text``, the remaining words joined by spaces. A null text is
    treated as empty. Rows with the same id are not deduplicated against each other, and rows with
    a null id neither have words removed nor cause removals from other rows.
    """

    def emit_anchor_keys(batches: Batches) -> Iterator[tuple[Claims, np.ndarray]]:
        for batch in slice_text_batches(batches):
            windows = _Windows(batch["text"], window_size)
            anchor_keys = windows.anchors()
            is_run_start = ragged.run_start_mask(anchor_keys, windows.texts)
            doc_ids = batch["doc_id"].to_numpy()[windows.texts[is_run_start]]
            yield Claims(
                doc_ids, anchor_keys[is_run_start].view(np.int64)
            ), anchor_keys[is_run_start]

    def emit_window_keys(batches: Batches) -> Iterator[tuple[Claims, np.ndarray]]:
        for batch in map(pa.RecordBatch.drop_null, slice_text_batches(batches)):
            windows = _Windows(batch["text"], window_size)
            is_candidate = windows.listed(windows.anchors(), batch["keys"])
            doc_ids = batch["doc_id"].to_numpy()[windows.texts[is_candidate]]
            claims = Claims(doc_ids, windows.hashes()[is_candidate].view(np.int64))
            yield claims, windows.hashes(SECONDARY_BASE)[is_candidate]

    def remove_windows(texts: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        windows = _Windows(texts, window_size)
        return windows.without(windows.listed(windows.hashes(), duplicate_hashes))

    join_key_col = temp_column_name()
    keys_col = temp_column_name()

    def with_keys(doc_keys: DataFrame) -> DataFrame:
        # Both joins need the same shuffle of the documents, so Spark reuses the exchange.
        return docs.join(
            doc_keys.toDF(join_key_col, keys_col),
            col("doc_id") == col(join_key_col),
            "left",
        )

    estimated_key_count = total_text_bytes(docs) // _BYTES_PER_KEY
    doc_id = col("doc_id").cast("long")
    shared_anchors = find_shared_keys(
        docs.select(doc_id, "text").dropna(), emit_anchor_keys, estimated_key_count
    )
    candidates = with_keys(shared_anchors).select(
        doc_id, "text", col(keys_col).alias("keys")
    )
    duplicates = find_shared_keys(
        candidates, emit_window_keys, estimated_key_count, spare_first=True
    )
    dedup_result = make_text_udf(remove_windows, _RESULT_SCHEMA)("text", keys_col)
    return with_struct_fields(with_keys(duplicates), dedup_result).drop(
        join_key_col, keys_col
    )


class _Windows:
    """Sliding word windows over a batch of texts, with each window's start offset and row index."""

    def __init__(self, texts: pa.Array, width: int):
        self.width, self.words = width, split_words(texts)
        self.symbols = self.words.hashes()
        self.starts = ragged.window_starts(self.words.offsets, width)
        self.offsets = np.searchsorted(self.starts, self.words.offsets)
        self.texts = ragged.offsets_to_row_ids(self.offsets)

    def anchors(self) -> np.ndarray:
        """Return the anchor of each window."""
        return anchors(self.symbols, self.starts, self.width)

    def hashes(self, base: int = BASE) -> np.ndarray:
        """Return the rolling hash of each window's words."""
        return rolling_hashes(self.symbols, self.width, base)[self.starts]

    def listed(
        self, window_keys: np.ndarray, keys_per_text: pa.ListArray
    ) -> np.ndarray:
        """Return a mask of the windows whose key appears in their text's sorted key list."""
        keys, bounds = ragged.from_list_array(keys_per_text)
        window_keys, found = window_keys.view(np.int64), np.zeros(
            len(window_keys), bool
        )
        for row in np.flatnonzero(np.diff(bounds)):
            span = slice(self.offsets[row], self.offsets[row + 1])
            found[span] = ragged.isin_sorted(
                window_keys[span], keys[bounds[row] : bounds[row + 1]]
            )
        return found

    def without(self, is_duplicate: np.ndarray) -> pa.StructArray:
        """Remove the flagged windows; return word counts, removed spans and remaining text per row."""
        words = self.words
        starts, ends = ragged.merge_spans(
            self.starts[is_duplicate], self.starts[is_duplicate] + self.width
        )
        keep_mask = np.ones(len(self.symbols), bool)
        keep_mask[ragged.concat_ranges(starts, ends - starts)] = False
        n_kept = ragged.row_sums(keep_mask, words.offsets)
        kept_words = ragged.to_list_array(
            words.values.filter(keep_mask), ragged.lengths_to_offsets(n_kept)
        )
        span_offsets = np.searchsorted(starts, words.offsets)
        text_starts = words.offsets[ragged.offsets_to_row_ids(span_offsets)]
        return ragged.to_struct_array(
            n_words=words.counts,
            n_removed=words.counts - n_kept,
            removed=ragged.to_list_array(
                ragged.to_struct_array(
                    start=starts - text_starts, end=ends - text_starts
                ),
                span_offsets,
            ),
            kept_text=pc.binary_join(kept_words, pa.scalar(" ", pa.large_string())),
        )
