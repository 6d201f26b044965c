import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from loanloom.llm.common import hashing, ragged
from loanloom.llm.common.components import connected_components
from loanloom.llm.common.frames import sample_per_class
from loanloom.llm.common.shared_keys import (
    MAX_FAN_OUT,
    Claims,
    Routing,
    find_shared_keys,
)
from loanloom.llm.common.words import split_words
from tests.comparing import assert_rows
from tests.llm.made_up_texts import lower, words_of


@given(st.lists(st.none() | st.text("aBÉ \t\n\x0b\x1c\u00a0\U0001f600")))
def test_split_words_matches_regex_on_sliced_array(texts):
    words = split_words(pa.array(["before", *texts], pa.string())[1:], lower=True)
    actual = ragged.to_list_array(words.values, words.offsets).to_pylist()
    assert actual == [words_of(lower(text)) for text in texts]


@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 5))
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(symbols, size):
    hashes = hashing.rolling_hashes(np.array(symbols, np.uint64), size).tolist()
    ngrams = [tuple(symbols[i : i + size]) for i in range(len(symbols) - size + 1)]
    assert len(hashes) == len(ngrams)
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 9))
def test_sliding_argmin_returns_rightmost_minimum(values, width):
    windows = (range(i, i + width) for i in range(len(values) - width + 1))
    expected = [min(window, key=lambda i: (values[i], -i)) for window in windows]
    assert (
        hashing.sliding_argmin(np.array(values, np.uint64) << 40, width).tolist()
        == expected
    )


@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_bounded_slices_cover_all_rows_within_budget(sizes, budget):
    chunks = [
        sizes[row_slice]
        for row_slice in ragged.bounded_slices(np.array(sizes, int), budget)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk) <= budget or len(chunk) == 1 for chunk in chunks)


@pytest.mark.parametrize(("expected_keys", "fan_out"), [(100, MAX_FAN_OUT), (1500, 3)])
@pytest.mark.parametrize("spare_first", [False, True])
def test_finds_shared_keys_across_batches_and_merges(
    table, configure, spare_first, expected_keys, fan_out
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = random.Random(1)
    pairs = [(rng.randrange(-50, 50), rng.randrange(-900, 900)) for _ in range(1000)]
    pairs += [(owner, 7) for owner in range(500)] + pairs[:200]
    rng.shuffle(pairs)

    def extract_keys(batches):
        for batch in batches:
            keys = batch["key"].to_numpy()
            yield Claims(batch["owner"].to_numpy(), keys), keys.view(np.uint64)

    owners_by_key = defaultdict(set)
    expected = defaultdict(list)
    for owner, key in pairs:
        owners_by_key[key].add(owner)
    for key in sorted(key for key in owners_by_key if len(owners_by_key[key]) > 1):
        for owner in sorted(owners_by_key[key])[spare_first:]:
            expected[owner].append(key)
    df = table("owner long, key long", pairs)
    result_df = find_shared_keys(
        df, extract_keys, expected_keys, spare_first, 60, fan_out
    )
    assert_rows(result_df, expected.items())


def test_task_batching_is_independent_of_row_order(table, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})

    def key_by_batch_index(batches):
        for batch_index, batch in enumerate(batches):
            keys = np.full(batch.num_rows, batch_index)
            yield Claims(batch["owner"].to_numpy(), keys), keys.view(np.uint64)

    def get_batch_assignments(seed):
        df = table("owner long", random.Random(seed).sample(range(50), 50)).coalesce(1)
        return dict(find_shared_keys(df, key_by_batch_index, 50).collect())

    assert get_batch_assignments(1) == get_batch_assignments(2) != {}


@pytest.mark.parametrize(
    ("buckets", "hops"), [(1, 1), (16_384, 1), (8_000_000, 2), (10**9, 3)]
)
def test_routing_avoids_small_packets_at_any_bucket_count(buckets, hops):
    hashes = hashing.mix64(np.arange(500_000, dtype=np.uint64))
    claims = Claims(np.arange(len(hashes)), hashes.view(np.int64))
    routing = Routing.to(buckets)
    packets = routing.packets(claims, hashes, routing.buckets - 1, settled=False)
    assert routing.hops == hops and buckets <= routing.buckets <= 1.01 * buckets
    assert len(hashes) / packets.num_rows >= 30
    assert max(packets["bucket"].to_pylist()) < routing.buckets


def test_connected_components_handles_long_chain_and_star_graphs(table):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert_rows(connected_components(table("a long, b long", edges)), expected)


def test_sample_per_class_caps_majority_and_keeps_minority(spark):
    df = spark.range(5000).withColumn("label", (col("id") < 30).cast("int"))
    sample_df = sample_per_class(df, "label", {0: 4970, 1: 30}, 100)
    class_counts = dict(sample_df.groupBy("label").count().collect())
    assert class_counts[1] == 30 and 70 <= class_counts[0] <= 100
