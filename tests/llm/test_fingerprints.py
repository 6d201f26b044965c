import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from loanloom.llm.common.hashing import rolling_hashes
from loanloom.llm.fingerprints import (
    GRAM_SIZE,
    GUARANTEE_THRESHOLD,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.comparing import assert_rows
from tests.llm.made_up_texts import DOCUMENT_SCHEMA


def fingerprint_brute_force(text: str) -> list[tuple[int, int]]:
    ngrams = (text[i : i + GRAM_SIZE] for i in range(len(text) - GRAM_SIZE + 1))
    hashes = [
        int(rolling_hashes(np.array([*map(ord, ngram)], np.uint64), GRAM_SIZE)[0])
        for ngram in ngrams
    ]
    windows = (
        range(i, i + GUARANTEE_THRESHOLD - GRAM_SIZE + 1)
        for i in range(len(text) - GUARANTEE_THRESHOLD + 1)
    )
    min_positions = {min(window, key=lambda i: (hashes[i], -i)) for window in windows}
    return [(pos, hashes[pos]) for pos in sorted(min_positions)]


def generate_random_text(rng: random.Random, length: int) -> str:
    return "".join(rng.choices("ab é\U0001f600", k=length))


def test_fingerprints_match_brute_force_winnowing(table):
    rng = random.Random(0)
    texts = [
        generate_random_text(rng, rng.randint(GUARANTEE_THRESHOLD, 300))
        for _ in range(20)
    ] + ["ab" * 60]
    for row in with_fingerprints(
        table(DOCUMENT_SCHEMA, enumerate(texts)).coalesce(2)
    ).collect():
        hashes = (value % 2**64 for value in row.fingerprint.hashes)
        assert list(zip(row.fingerprint.positions, hashes)) == fingerprint_brute_force(
            row.text
        )


def test_shared_passage_yields_common_hash_at_same_relative_offset(table):
    rng = random.Random(1)
    passage = generate_random_text(rng, GUARANTEE_THRESHOLD)
    rows = [
        (
            offset,
            generate_random_text(rng, offset)
            + passage
            + generate_random_text(rng, 70 - offset),
        )
        for offset in range(71)
    ]
    aligned_fingerprints = [
        {(pos - row.doc_id, value) for value, pos in zip(*row.fingerprint)}
        for row in with_fingerprints(table(DOCUMENT_SCHEMA, rows)).collect()
    ]
    assert set.intersection(*aligned_fingerprints)


def test_similarity_approximates_text_overlap(table):
    rng = random.Random(2)
    a, b, c = (generate_random_text(rng, 5000) for _ in range(3))
    pairs = [(a, a, 1), (a + b, a + c, 1 / 3), (a, b, 0)]
    pairs += [("", None, 1), ("x", "x", 1), ("x", "y", 0)]
    fingerprints_df = table("a string, b string, expected double", pairs).withColumns(
        {"a": fingerprint("a"), "b": fingerprint("b")}
    )
    for actual, expected in fingerprints_df.select(
        fingerprint_similarity(col("a"), col("b")), "expected"
    ).collect():
        assert actual == pytest.approx(expected, abs=0.04)


def test_handles_edge_cases_and_empty_inputs(odd_docs, no_docs):
    rows = with_fingerprints(odd_docs).collect()
    pairs = {(row.text or "", tuple(row.fingerprint.hashes)) for row in rows}
    assert len(rows) == odd_docs.count()
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert dict(pairs)[""] == ()
    assert_rows(with_fingerprints(no_docs), [])
