"""Pack documents into training sequences using Harmonic bin packing (Lee and Lee, 1985)."""

import itertools
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from loanloom.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    slice_text_batches,
)
from loanloom.llm.kernels.token_ids import ID_TYPE, TokenEncoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MIXED_CLASS = 0
_TOKENS_PER_BATCH = 1 << 20
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " size_class int, ids binary"
)


class Piece(NamedTuple):
    """A span of ``length`` token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicPacking:
    """Harmonic bin packing of document pieces into fixed-capacity sequences.

    Size class k covers lengths in (capacity / (k + 1), capacity / k], packed k per sequence. The
    last of the ``classes`` also takes all shorter pieces, as many per sequence as fit. A document
    is split if it would fill less than ``min_fill`` of its slot. With ``min_fill=0``, only
    documents longer than a sequence are split, at the cost of more padding.
    """

    capacity: int = 2048
    classes: int = 20
    min_fill: float = 0.95

    def __post_init__(self) -> None:
        if min(self.capacity, self.classes) < 1 or not 0 <= self.min_fill <= 1:
            raise ValueError(
                "capacity and classes must be positive, and min_fill from 0 to 1"
            )

    def class_of(self, length: int) -> int:
        """Return the size class for ``length``, or 0 if it exceeds the capacity."""
        return min(self.capacity // length, self.classes)

    def cut(self, length: int) -> Iterator[int]:
        """Yield a document's piece lengths. Each split fills one slot of the next size class."""
        while length:
            size_class = self.class_of(length)
            fits = size_class == self.classes or size_class * length >= max(
                self.min_fill * self.capacity, 1
            )
            piece_length = length if fits else self.capacity // (size_class + 1)
            yield piece_length
            length -= piece_length

    def fill(self, pieces: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield ``(size_class, pieces)`` per sequence, keeping at most one open per class.

        Sequences still open at the end are repacked as ``MIXED_CLASS`` using first-fit decreasing.
        """
        open_sequences = defaultdict(list)
        used_tokens = Counter()
        for piece in pieces:
            size_class = self.class_of(piece.length)
            if used_tokens[size_class] + piece.length > self.capacity:
                used_tokens[size_class] = 0
                yield size_class, open_sequences.pop(size_class)
            open_sequences[size_class].append(piece)
            used_tokens[size_class] += piece.length
        remaining = sorted(
            itertools.chain(*open_sequences.values()), key=lambda piece: -piece.length
        )
        while remaining:
            free_capacity = self.capacity
            packed = []
            deferred = []
            for piece in remaining:
                if piece.length <= free_capacity:
                    packed.append(piece)
                    free_capacity -= piece.length
                else:
                    deferred.append(piece)
            yield MIXED_CLASS, packed
            remaining = deferred


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = 1,
    harmonic: HarmonicPacking = HarmonicPacking(),
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack every token into exactly one sequence.

    Returns one row per piece with the fields of ``Piece`` (``ids`` as little-endian unsigned
    32-bit integers), its ``sequence_id``, its ``offset`` in that sequence and the sequence's
    ``size_class``. Other input columns are dropped. The tokenizer defaults to
    ``DEFAULT_TOKENIZER`` in the directory set by the TOKENIZER_DIR environment variable.

    Each partition is packed independently, so there is no shuffle. Rows are sorted by id and text
    within each partition, so a retried task builds the same sequences. A null or empty text
    produces only the end id. Duplicate rows are each packed, and a null ``doc_id`` stays null.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        TokenEncoder(path.read_text("utf-8"))
    )

    def generate_pieces(batches: Batches) -> Iterator[Piece]:
        for batch in slice_text_batches(batches):
            ids, offsets = broadcast_encoder.value.encode(batch["text"], end_id)
            bounds = itertools.pairwise(offsets.tolist())
            for doc_id, (doc_start, doc_end) in zip(
                batch["doc_id"].to_pylist(), bounds
            ):
                position = doc_start
                for length in harmonic.cut(doc_end - doc_start):
                    id_bytes = ids[position : position + length].tobytes()
                    yield Piece(
                        doc_id,
                        position - doc_start,
                        length,
                        doc_end - doc_start,
                        id_bytes,
                    )
                    position += length

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        first_sequence_id = TaskContext.get().partitionId() << 32
        sequences = enumerate(
            harmonic.fill(generate_pieces(batches)), first_sequence_id
        )
        for batch in itertools.batched(
            sequences, max(1, _TOKENS_PER_BATCH // harmonic.capacity)
        ):
            rows = []
            for sequence_id, (size_class, pieces) in batch:
                offsets = itertools.accumulate(
                    (piece.length for piece in pieces), initial=0
                )
                for piece, offset in zip(pieces, offsets):
                    rows.append((*piece, sequence_id, offset, size_class))
            column_names = (*Piece._fields, "sequence_id", "offset", "size_class")
            yield dict(zip(column_names, map(list, zip(*rows))))

    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    return map_batches(sorted_docs, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, piece ``offsets`` and token ``ids``.

    The ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    sorted_parts = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts.alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    padded_ids = rpad(ids, capacity * ID_TYPE.itemsize, padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )
