"""Corpus pipeline tests. The insults and the credential are synthetic test data."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loanloom.llm.packing import DEFAULT_TOKENIZER
from loanloom.sources.scratch import materialize
from tests.llm.made_up_texts import apply_random_edits, generate_words

TOXIC = range(30)
COPY = 100
NEAR_COPY = 101
LEAK = 50
SECRET = 51


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rng = random.Random("pipeline")
    words_by_doc = {
        doc_id: generate_words(rng, 100) + ["nitwit"] * 3 * (doc_id in TOXIC)
        for doc_id in range(100)
    }
    words_by_doc |= {
        COPY: words_by_doc[60],
        NEAR_COPY: apply_random_edits(rng, words_by_doc[61], 2),
    }
    words_by_doc[SECRET] += ["password:", "correct-horse"]
    return {doc_id: " ".join(words) for doc_id, words in words_by_doc.items()}


@pytest.fixture(scope="module")
def folder(table, texts, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    tables = {
        "documents": table("doc_id long, text string, n_chars long", documents),
        "labels": table(
            "doc_id long, toxic int",
            [(doc_id, int(doc_id in TOXIC)) for doc_id in range(5, 95)],
        ),
        "benchmark": table("item_id long, text string", [(0, texts[LEAK][100:300])]),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, texts, folder
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    token_ids_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, folder).collect()):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = {
        doc_id: texts[doc_id]
        for doc_id in texts.keys() - {*TOXIC, COPY, NEAR_COPY, LEAK}
    }
    expected[SECRET] = texts[SECRET].replace("correct-horse", "[REDACTED]")
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


def test_masking_recomputes_character_count(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    masked_rows = corpus_pipeline.mask_secrets(spark, docs_df, folder).collect()
    assert all(row.n_chars == len(row.text) for row in masked_rows)


@pytest.mark.parametrize(("given", "lost"), [("odd_docs", 2), ("no_docs", 0)])
def test_stages_preserve_columns_for_edge_case_rows_and_empty_input(
    spark, folder, request, given, lost
):
    docs_df = input_df = request.getfixturevalue(given)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
    assert (
        docs_df.exceptAll(input_df).count(),
        input_df.exceptAll(docs_df).count(),
    ) == (0, lost)
    assert (
        corpus_pipeline.pack(spark, docs_df, folder).filter("start = 0").count()
        == docs_df.count()
    )
