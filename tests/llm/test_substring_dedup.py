import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanloom.llm.common.hashing import mix64
from loanloom.llm.common.ragged import run_start_mask
from loanloom.llm.kernels.recompression import anchors
from loanloom.llm.substring_dedup import remove_duplicate_passages
from tests.comparing import assert_rows
from tests.llm.made_up_texts import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    words_of,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")
SYMBOLS = st.lists(st.integers(1, 4), max_size=30)


def deduplicate_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    def build_windows(doc_id: int | None, words: list[str]) -> list[str]:
        starts = range(0 if doc_id is None else len(words) - width + 1)
        return [" ".join(words[start : start + width]) for start in starts]

    rows, min_id_by_window, result = (
        [(doc_id, words_of(text)) for doc_id, text in rows],
        {},
        [],
    )
    for doc_id, words in rows:
        for window in build_windows(doc_id, words):
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    for doc_id, words in rows:
        starts = [
            i
            for i, window in enumerate(build_windows(doc_id, words))
            if min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            position for start in starts for position in range(start, start + width)
        }
        kept_words = (
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append(
            (doc_id, len(words), len(removed_positions), " ".join(kept_words))
        )
    return result


@given(SYMBOLS, SYMBOLS.filter(len), SYMBOLS)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    def compute_anchor(symbols: list[int], start: int) -> int:
        return anchors(
            mix64(np.array(symbols, np.uint64)), np.array([start]), len(window)
        )[0]

    assert compute_anchor(prefix + window + suffix, len(prefix)) == compute_anchor(
        window, 0
    )


def test_anchors_are_sparse_and_rarely_collide():
    word_hashes = mix64(np.random.default_rng(0).integers(1, 30, 50_000, np.uint64))
    anchor_hashes = anchors(word_hashes, np.arange(len(word_hashes) - 12), 13)
    anchor_hashes = anchor_hashes[run_start_mask(anchor_hashes)]
    assert len(anchor_hashes) < 0.35 * len(word_hashes)
    assert len(np.unique(anchor_hashes)) > 0.99 * len(anchor_hashes)


@pytest.mark.parametrize("width", [2, 13, 50])
def test_passage_deduplication_matches_brute_force(table, width):
    rng = random.Random(width)
    passages = [generate_words(rng, 120) for _ in range(5)] + [
        ["a"] * 70,
        ["a", "b"] * 40,
        ["a", "A"],
    ]
    rows = []
    for doc_id in rng.sample(range(-100, 100), 120):
        excerpts = (
            apply_random_edits(rng, rng.choice(passages), 1)[rng.randrange(40) :]
            for _ in "ab"
        )
        rows.append(
            (
                doc_id,
                "\n ".join(
                    " ".join(generate_words(rng, 5) + excerpt) for excerpt in excerpts
                ),
            )
        )
    expected = deduplicate_brute_force(rows, width)
    assert sum(0 < n_removed < n_words for _, n_words, n_removed, _ in expected) > 50
    assert_rows(
        remove_duplicate_passages(table(DOCUMENT_SCHEMA, rows), width).select(
            *RESULT_COLUMNS
        ),
        expected,
    )


def test_spans_report_removed_word_offsets(table):
    docs_df = table(DOCUMENT_SCHEMA, [(1, "a b c"), (2, "x a b c y b c")])
    spans_df = (
        remove_duplicate_passages(docs_df, 2)
        .filter("doc_id = 2")
        .selectExpr("inline(removed)")
    )
    assert_rows(spans_df, [(1, 4), (5, 7)])


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result_df = remove_duplicate_passages(odd_docs).select(*RESULT_COLUMNS, "keys")
    assert_rows(
        result_df,
        [(*row, "extra") for row in deduplicate_brute_force(make_edge_case_rows(), 13)],
    )
    assert_rows(remove_duplicate_passages(no_docs), [])
