import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanloom.llm import queries
from loanloom.llm.common import ragged
from loanloom.llm.kernels.token_ids import TokenEncoder
from loanloom.llm.packing import (
    DEFAULT_TOKENIZER,
    MIXED_CLASS,
    HarmonicPacking,
    Piece,
    assemble_sequences,
    pack_documents,
)
from tests.comparing import assert_rows
from tests.llm.made_up_texts import DOCUMENT_SCHEMA, make_edge_case_rows, generate_words

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\u00a0",
    "\u2003",
    "\x85",
    "a",
    "é",
    "'s",
    "1",
    "!",
    "<|endoftext|>",
]
FRAGMENTS += ["'", "ll", ".", "\x1c", "\u3000", "à"]


def read_tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text("utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_cached_encoding_matches_tokenizer(name):
    encoder = TokenEncoder(read_tokenizer_file(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_token_ids_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert (
            ragged.to_list_array(*encoder.encode(pa.array(texts), 1)).to_pylist()
            == expected
        )

    assert_token_ids_match()


@given(st.lists(st.integers(1, 300)), st.sampled_from([0, 0.9, 1]))
def test_sequences_respect_capacity_and_size_class_piece_count(lengths, min_fill):
    packer = HarmonicPacking(100, 6, min_fill)
    piece_lengths = (
        piece_length for length in lengths for piece_length in packer.cut(length)
    )
    pieces = [
        Piece(i, 0, piece_length, 0, b"")
        for i, piece_length in enumerate(piece_lengths)
    ]
    sequences = list(packer.fill(pieces))
    assert sum(piece.length for piece in pieces) == sum(lengths)
    assert sorted(
        piece for _, sequence_pieces in sequences for piece in sequence_pieces
    ) == sorted(pieces)
    for size_class, sequence_pieces in sequences:
        assert 0 < sum(piece.length for piece in sequence_pieces) <= 100
        assert size_class in (MIXED_CLASS, packer.classes, len(sequence_pieces))


def test_packing_plan_places_each_token_once_with_little_padding(
    spark, medium_dir, ids_of
):
    docs = queries.read_documents(spark, medium_dir).collect()
    expected = {row.doc_id: ids_of(row.text) for row in docs}
    pieces = queries.packing_plan(spark, medium_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        token_ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4")
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.97 * 2048 * len(sequence_lengths)


def test_packing_is_independent_of_row_order_within_partition(table):
    rng = random.Random(0)
    rows = [(n, " ".join(generate_words(rng, rng.randrange(400)))) for n in range(60)]
    input_dfs = (
        table(DOCUMENT_SCHEMA, ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    forward_df, reversed_df = map(pack_documents, input_dfs)
    assert_rows(forward_df, reversed_df.collect())
    assert "Exchange" not in forward_df._jdf.queryExecution().executedPlan().toString()


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(table, ids_of):
    for text, padding in [("a b c", 0), ("a b c d", 11)]:
        pieces_df = pack_documents(
            table(DOCUMENT_SCHEMA, [(1, text)]),
            harmonic=HarmonicPacking(16, min_fill=0),
        )
        (sequence,) = assemble_sequences(pieces_df, 16, pad_id=9).collect()
        assert (
            np.frombuffer(sequence.ids, "<u4").tolist() == ids_of(text) + [9] * padding
        )


def test_packing_preserves_tokens_of_edge_case_rows(odd_docs, no_docs, ids_of):
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for piece in pack_documents(odd_docs).collect():
        actual[piece.doc_id].update(
            enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
        )
    for doc_id, text in make_edge_case_rows():
        expected[doc_id].update(enumerate(ids_of(text)))
    assert actual == expected
    assert_rows(pack_documents(no_docs), [])
