import random
import re

import pytest

from loanloom.llm.decontamination import find_contamination
from tests.comparing import assert_rows
from tests.llm.made_up_texts import DOCUMENT_SCHEMA, lower, make_edge_case_rows

ITEM_SCHEMA = "item_id long, text string"


def find_leaks_brute_force(text: str | None, items: list[tuple]) -> tuple[int, set]:
    """Return the word count and the set of matching (item_id, word position) pairs."""

    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    words, matches = tokenize(text), set()
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        ngram_size = min(len(item_words), 10)
        item_ngrams = {
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(words) - ngram_size + 1 if item_words else 0):
            if words[i : i + ngram_size] in item_ngrams:
                matches.update((item_id, pos) for pos in range(i, i + ngram_size))
    return len(words), matches


def assert_leaks(rows: list, items: list[tuple]) -> None:
    for row in rows:
        n_words, matches = find_leaks_brute_force(row.text, items)
        assert {
            (span.item_id, pos)
            for span in row.leaks
            for pos in range(span.start, span.end)
        } == matches
        assert (row.n_words, row.n_hit) == (n_words, len({pos for _, pos in matches}))
        assert row.contaminated == bool(matches)


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 500], ids=["one block", "several blocks"]
)
def test_finds_all_matches_with_two_word_vocabulary(table, block_bytes):
    rng = random.Random(0)

    def generate_text(n_words: int) -> str:
        return "".join(rng.choices(["a ", "A, ", "é-", "é\n"], k=n_words))

    items = list(
        enumerate(map(generate_text, [4, 6, 7, 9, 10, 10, 11, 12, 25, 40] * 2))
    )
    docs_df = table(
        DOCUMENT_SCHEMA,
        [(doc_id, generate_text(rng.randrange(60))) for doc_id in range(200)],
    )
    rows = find_contamination(
        docs_df, table(ITEM_SCHEMA, items), block_bytes=block_bytes
    ).collect()
    assert len(rows) == 200 and 100 < sum(row.contaminated for row in rows) < 200
    assert_leaks(rows, items)


def test_nine_word_overlap_is_not_flagged_even_at_document_boundary(table):
    words = [f"w{n}" for n in range(20)]
    docs_df = table(
        DOCUMENT_SCHEMA, [(1, " ".join(words[:9])), (2, " ".join(words[9:19]))]
    ).coalesce(1)
    result_df = find_contamination(
        docs_df, table("item_id string, text string", [("x", " ".join(words))])
    )
    assert_rows(result_df.select("doc_id", "n_hit"), [(1, 0), (2, 10)])


def test_handles_edge_cases_and_empty_inputs(table, odd_docs, no_docs):
    passage = make_edge_case_rows()[3][1]
    items = [(1, passage), (1, passage), (None, "la " * 12), (2, None), (3, "?!")]
    rows = find_contamination(odd_docs, table(ITEM_SCHEMA, items)).collect()
    assert [row.score for row in rows] == ["extra"] * len(make_edge_case_rows())
    assert_leaks(rows, items)
    assert_rows(
        find_contamination(odd_docs, table(ITEM_SCHEMA, [])).filter("contaminated"), []
    )
    assert_rows(find_contamination(no_docs, table(ITEM_SCHEMA, items)), [])
