import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from loanloom.llm import queries
from loanloom.llm.kernels.output_codes import (
    build_codebook,
    decode,
    codeword_distances,
    least_distance,
)
from loanloom.llm.language_id import train_language_identifier
from tests.comparing import assert_rows
from tests.llm.made_up_texts import DOCUMENT_SCHEMA, generate_words

LABELLED_SCHEMA = "lang string, text string"


@pytest.mark.parametrize("classes", [2, 4, 6, 7, 40])
def test_decoding_corrects_bit_errors_up_to_min_distance_bound(classes):
    codebook = build_codebook(classes)
    assert least_distance(codebook) >= codebook.shape[1] / 4
    assert (np.abs(codebook.sum(axis=0)) < classes).all()
    margins = 3.0 * codebook
    margins[:, : (least_distance(codebook) - 1) // 2] *= -1
    assert decode(codeword_distances(codebook, np.ones(codebook.shape), margins))[
        0
    ].tolist() == [*range(classes)]


def test_zero_weight_bit_does_not_penalize_its_class():
    codebook = build_codebook(4)
    margins = 1.0 * codebook[:1]
    bit_weights = np.ones(codebook.shape)
    margins[0, 0] *= -20
    assert codeword_distances(codebook, bit_weights, margins).argmin() != 0
    bit_weights[0, 0] = 0
    assert codeword_distances(codebook, bit_weights, margins).argmin() == 0


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    docs_df = queries.read_documents(spark, medium_dir).select("doc_id", "lang")
    rows = (
        queries.predicted_languages(spark, medium_dir).join(docs_df, "doc_id").collect()
    )
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98


def test_distinguishes_many_languages_and_flags_mixed_text_as_ambiguous(table):
    rng = random.Random(0)
    # Each synthetic language samples ten syllables from a shared pool of forty.
    syllables = [consonant + vowel for consonant in "ptkmnsлж" for vowel in "aeioü"]
    languages = {f"l{n}": " ".join(rng.sample(syllables, 10)) for n in range(9)}

    def generate_labelled_rows(count: int) -> list[tuple]:
        return [
            (lang, " ".join(generate_words(rng, 40, pool)))
            for lang, pool in [*languages.items()] * count
        ]

    model = train_language_identifier(
        table(LABELLED_SCHEMA, generate_labelled_rows(30)), calibration_rows=20
    )
    monolingual_rows = generate_labelled_rows(5)
    mixed_rows = [
        (None, f"{a} {b}")
        for (_, a), (_, b) in zip(monolingual_rows, monolingual_rows[1:])
    ]
    rows = model.identify(
        table(LABELLED_SCHEMA, monolingual_rows + mixed_rows)
    ).collect()
    assert all(
        row.lang == row.lang_pred and not row.ambiguous for row in rows if row.lang
    )
    assert np.mean([row.ambiguous for row in rows if not row.lang]) > 0.8


def test_handles_edge_case_rows_and_too_few_languages(table, odd_docs, no_docs):
    def train_and_predict(train_df, docs_df):
        return (
            train_language_identifier(train_df)
            .identify(docs_df)
            .select("lang_pred", "score")
        )

    labelled_df = odd_docs.withColumn("lang", (col("doc_id") % 3).cast("string"))
    rows = train_and_predict(labelled_df, odd_docs).collect()
    assert [row.score for row in rows if row.lang_pred == "und"] == [0] * 4
    assert sum(0 < row.score <= 1 for row in rows) == len(rows) - 4
    docs_df = table(DOCUMENT_SCHEMA, [(1, "ж"), (2, "1 € …")])
    assert_rows(
        train_and_predict(table(LABELLED_SCHEMA, [("x", "a")]), docs_df),
        [("x", 1.0), ("und", 0.0)],
    )
    assert_rows(
        train_and_predict(table(LABELLED_SCHEMA, []), docs_df), [("und", 0.0)] * 2
    )
    assert_rows(
        train_and_predict(table(LABELLED_SCHEMA, [("x", ""), ("y", "")]), no_docs), []
    )
