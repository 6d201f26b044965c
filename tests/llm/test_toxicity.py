"""Toxicity classifier tests. The insults and their misspellings are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import queries
from loanloom.llm.kernels.lexicon import NO_TERM, FuzzyLexicon, allowed_edits
from loanloom.llm.toxicity import ToxicityModel, train_toxicity_model
from loanloom.sources.tables import read_table
from tests.comparing import assert_rows
from tests.llm.made_up_texts import DOCUMENT_SCHEMA, make_edge_case_rows, generate_words

LABEL_SCHEMA = "doc_id long, toxic int"


def compute_edit_distance(word: str, term: str) -> int:
    row = list(range(len(term) + 1))
    for word_char in word:
        prev_row, row = row, [row[0] + 1]
        for i, term_char in enumerate(term):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (word_char != term_char),
                )
            )
    return row[-1]


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=10), unique=True, max_size=8),
    st.lists(st.text("abéx", max_size=14), max_size=40),
)
def test_automaton_finds_nearest_term_within_allowed_edit_distance(terms, words):
    words += [term[1:] + suffix for term in terms for suffix in ("", "x", "ab")]
    expected = []
    for word in words:
        candidates = [
            (compute_edit_distance(word, term), i) for i, term in enumerate(terms)
        ]
        candidates = [
            (distance, i)
            for distance, i in candidates
            if distance <= allowed_edits(terms[i])
        ]
        expected.append(min(candidates, default=(0, NO_TERM)))
    term_indices, distances = FuzzyLexicon(terms).match(pa.array(words, pa.string()))
    assert list(zip(distances, term_indices)) == expected


def test_wildcard_term_matches_by_prefix():
    words = pa.array(["grob", "grob" + "x" * 50, "gro", "agrob"])
    assert FuzzyLexicon(["grob*"]).match(words)[0].tolist() == [0, 0, NO_TERM, NO_TERM]


def test_flags_misspelled_abuse_but_not_quoted_or_reported_abuse(table):
    expected = [
        ("You are a blockhead.", 1),
        ("what a BL0CKH3AD!!", 1),
        ("you blokhed", 1),
        ("Go away, n*twit.", 1),
        ('"Fine." Go away, nitwit, and take your "advice".', 1),
        ('The word "blockhead" is rude.', 0),
        ("Somebody said “you are a nitwit” and left the room.", 0),
        ("In the first act of the play, the cook is called a nitwit.", 0),
        ("The block has a head office.", 0),
    ]
    docs_df = table("text string", [text for text, _ in expected])
    scores_df = ToxicityModel.from_terms(["Blockhead", "nitwit"]).score(docs_df)
    assert_rows(scores_df.select("text", "predicted"), expected)


def test_training_learns_toxic_terms_and_allowlists_similar_benign_words(table):
    rng = random.Random(0)
    suffixes = [" dunce dunce", " dance dance"]
    rows = [
        (n, " ".join(generate_words(rng, 40)) + suffixes[n % 4 > 0]) for n in range(200)
    ]
    labels_df = table(LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(200)])
    model = train_toxicity_model(
        table(DOCUMENT_SCHEMA, rows), labels_df, rows_per_class=100
    )
    assert (model.terms, model.innocent) == (("dunce",), {"dance"})
    expected = [("a dance", 0), ("a dunse", 1), ("a dunce", 1)]
    docs_df = table("text string", [text for text, _ in expected])
    assert_rows(model.score(docs_df).select("text", "predicted"), expected)


def test_predicts_held_out_labels(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir)
    labels_df = read_table(spark, medium_dir, "labels")
    rows = scores_df.join(labels_df, "doc_id").filter("held_out").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.8
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.02


def test_handles_edge_case_rows_and_labels_and_empty_input(table, odd_docs, no_docs):
    labels_df = table(
        LABEL_SCHEMA,
        [(1, 1), (2, 0), (4, 0), (4, 1), (5, None), (6, 0), (None, 1), (9, 2)],
    )
    for docs_df, train_labels_df in [
        (odd_docs, labels_df),
        (no_docs, labels_df),
        (odd_docs, labels_df.limit(0)),
    ]:
        model = train_toxicity_model(docs_df, train_labels_df)
        scores_df = (
            model.score(odd_docs)
            .filter("score > 0")
            .select("doc_id", "predicted", "toxic")
        )
        assert_rows(
            scores_df, [(doc_id, 0, "extra") for doc_id, _ in make_edge_case_rows()]
        )
    assert_rows(model.score(no_docs), [])
