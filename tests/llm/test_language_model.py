import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from loanloom.llm import queries
from loanloom.llm.common.ragged import lengths_to_offsets
from loanloom.llm.kernels.markov import HiddenMarkovModel
from loanloom.llm.language_model import END, ModelSettings, train_language_model
from tests.comparing import assert_rows
from tests.llm.made_up_texts import (
    DOCUMENT_SCHEMA,
    lower,
    make_edge_case_rows,
    generate_words,
    words_of,
)

SEQUENCES = [[0, 2], [1], [3, 3, 0, 1], [2, 0]]
SMALL_MODEL_SETTINGS = ModelSettings(
    states=3, iterations=2, symbols=20, frequent_words=60
)


def tokenize_text(text: str | None) -> list[str]:
    return [*words_of(lower(text)), END]


def compute_expected_unigram_row(
    text: str | None, counts: Counter, total_tokens: int
) -> tuple:
    frequencies = [counts[token] for token in tokenize_text(text)]
    score = math.fsum(
        math.log10((n + 1) / (total_tokens + len(counts) + 1)) for n in frequencies
    )
    return len(frequencies), sum(n > 0 for n in frequencies), score


def compute_path_probabilities(
    model: HiddenMarkovModel, symbols: list[int]
) -> dict[tuple, float]:
    return {
        path: model.start[path[0]]
        * math.prod(
            model.transitions[transition] for transition in itertools.pairwise(path)
        )
        * math.prod(model.emissions[emission] for emission in zip(path, symbols))
        for path in itertools.product(range(len(model.start)), repeat=len(symbols))
    }


def test_likelihoods_and_expected_counts_match_sums_over_all_paths():
    sample_dirichlet = np.random.default_rng(0).dirichlet
    model = HiddenMarkovModel(
        sample_dirichlet([1] * 3),
        sample_dirichlet([1] * 3, 3),
        sample_dirichlet([1] * 4, 3),
    )
    symbols_and_offsets = np.concatenate(SEQUENCES), lengths_to_offsets(
        list(map(len, SEQUENCES))
    )
    likelihoods = []
    counts = np.zeros(model.counts_shape)
    for symbols in SEQUENCES:
        path_probabilities = compute_path_probabilities(model, symbols)
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            transitions = [
                (state, 1 + next_state)
                for state, next_state in itertools.pairwise(path)
            ]
            for event in [
                (path[0], 0),
                *transitions,
                *((state, 4 + symbol) for state, symbol in zip(path, symbols)),
            ]:
                counts[event] += probability / likelihoods[-1]
    assert model.log10_likelihoods(*symbols_and_offsets) == pytest.approx(
        np.log10(likelihoods)
    )
    assert model.expected_counts(*symbols_and_offsets) == pytest.approx(
        counts, abs=1e-5
    )


def test_scores_match_reference_forward_algorithm(table):
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, rng.randrange(80))) for _ in range(40)]
    model = train_language_model(
        table(DOCUMENT_SCHEMA, enumerate(texts[:30])), SMALL_MODEL_SETTINGS
    )
    counts = Counter(token for text in texts[:30] for token in tokenize_text(text))
    symbol_by_word = {
        word: n for n, word in enumerate(model.frequent.words.to_pylist()[:19])
    }
    smoothed_rare_total = (
        sum(n + 1 for word, n in counts.items() if word not in symbol_by_word) + 1
    )

    def score(text: str) -> float:
        forward_probs = model.markov.start
        for token in tokenize_text(text):
            token_prob = (
                1
                if token in symbol_by_word
                else (counts[token] + 1) / smoothed_rare_total
            )
            forward_probs = (
                forward_probs
                * model.markov.emissions[:, symbol_by_word.get(token, -1)]
                * token_prob
            )
            forward_probs = forward_probs @ model.markov.transitions
        return math.log10(forward_probs.sum())

    expected = [
        (n, *compute_expected_unigram_row(t, counts, counts.total()), score(t))
        for n, t in enumerate(texts)
    ]
    assert_rows(model.score(table(DOCUMENT_SCHEMA, enumerate(texts))), expected)


def test_trained_model_is_independent_of_partition_count(table):
    rng = random.Random(1)
    docs_df = table(
        DOCUMENT_SCHEMA, [(n, " ".join(generate_words(rng, 30 * n))) for n in range(30)]
    )
    expected, actual = (
        train_language_model(docs_df.repartition(n), SMALL_MODEL_SETTINGS).markov
        for n in (1, 5)
    )
    assert actual.emissions == pytest.approx(expected.emissions, rel=1e-4)
    assert actual.transitions == pytest.approx(expected.transitions, rel=1e-4)


def test_hmm_outperforms_unigram_model_on_held_out_texts(spark, medium_dir):
    texts = dict(
        queries.read_documents(spark, medium_dir).select("doc_id", "text").collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize_text(texts[doc_id])
    )
    scores = queries.language_model_scores(spark, medium_dir).collect()
    total_tokens = counts.total()
    for row in scores:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            total_tokens,
        )
        expected = compute_expected_unigram_row(texts[row.doc_id], counts, total_tokens)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.9


def test_trains_and_scores_on_edge_case_rows_and_empty_input(odd_docs, no_docs):
    counts = Counter(
        token for _, text in make_edge_case_rows() for token in tokenize_text(text)
    )
    model = train_language_model(odd_docs, SMALL_MODEL_SETTINGS)
    scores_df = model.score(odd_docs)
    expected = [
        (n, *compute_expected_unigram_row(text, counts, counts.total()))
        for n, text in make_edge_case_rows()
    ]
    assert_rows(scores_df.filter("score < 0 AND score > -1e9").drop("score"), expected)
    assert_rows(model.score(no_docs), [])
    untrained_scores_df = train_language_model(no_docs, SMALL_MODEL_SETTINGS).score(
        odd_docs.filter("doc_id = 1")
    )
    assert_rows(untrained_scores_df.filter("score < 0").drop("score"), [(1, 1, 0, 0.0)])
