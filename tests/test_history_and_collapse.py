from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product
from math import isnan, nan
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.operators.collapse import (
    collapse_duplicates,
    find_duplicate_keys,
    group_mode,
    split_duplicated,
)
from loanloom.operators.history import latest_per_key
from loanloom.operators.rollup import rollup_child
from tests.comparing import assert_rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
small = st.sampled_from([None, 0, 1, 2])
amounts = st.sampled_from([None, nan, 0.5, 4.0])


def test_latest_per_key_keeps_ties(table):
    rows = [
        (1, -3),
        (1, -1),
        (1, -1),
        (2, None),
        (3, -5),
        (3, None),
        (None, -2),
        (None, -4),
    ]
    latest_df = latest_per_key(table("k int, t int", rows), ["k"], ["t"])
    assert_rows(latest_df, [(1, -1), (1, -1), (3, -5), (None, -2)])
    assert_rows(latest_per_key(latest_df, ["k"], ["t"]), latest_df.collect())


def test_null_secondary_offset_does_not_fall_back_to_older_row(table):
    rows = [(1, -1, -9), (1, -1, -4), (1, -2, 0), (2, -1, None), (2, -2, 0)]
    latest_df = latest_per_key(table("k int, a int, b int", rows), ["k"], ["a", "b"])
    assert_rows(latest_df, [(1, -1, -4)])


def test_latest_per_key_ignores_nan_offsets(table):
    df = table("k int, t double", [(1, nan), (1, -2.0)])
    assert_rows(latest_per_key(df, ["k"], ["t"]), [(1, -2.0)])


def test_collapse_by_mean_returns_doubles(table):
    df = table("k int, x int", [(1, 1), (1, 2), (1, None), (2, 7)])
    assert_rows(collapse_duplicates(df, ["k"], "mean"), [(1, 1.5), (2, 7.0)])


def test_collapse_by_type_preserves_column_order(table):
    df = table(
        "k int, x double, n bigint, s string, d decimal(4, 1)",
        [
            (1, 10.0, 3, "b", Decimal(1)),
            (1, 20.0, 3, "a", Decimal(2)),
            (1, 60.0, 4, None, None),
            (2, nan, None, None, None),
        ],
    )
    expected = [(1, 30.0, 3, "a", 1.5), (2, None, None, None, None)]
    assert_rows(collapse_duplicates(df, ["k"], "typed"), expected)


def test_group_mode_ignores_nulls(table):
    df = table(
        "k int, n int", [(1, n) for n in (3, 3, 1, 1, None, None, None)] + [(2, None)]
    )
    assert_rows(group_mode(df, ["k"], ["n"]), [(1, 1), (2, None)])


def test_collapse_rejects_unsupported_types_and_strategies(table):
    with pytest.raises(TypeError, match="tags"):
        collapse_duplicates(table("k int, tags array<int>", []), ["k"], "typed")
    with pytest.raises(TypeError, match="name"):
        collapse_duplicates(table("k int, name string", []), ["k"], "mean")
    with pytest.raises(ValueError, match="median"):
        collapse_duplicates(table("k int, n int", []), ["k"], "median")


def test_distinguishes_duplicate_keys_from_exact_duplicates(table):
    df = table(
        "k int, x double", [(1, nan), (1, nan), (None, 1.0), (None, 2.0), (3, 1.0)]
    )
    assert_rows(find_duplicate_keys(df, ["k"]), [(1, 2, 1), (None, 2, 2)])
    duplicates_df, unique_df = split_duplicated(df, ["k"])
    assert duplicates_df.count() == 4
    assert_rows(unique_df, [(3, 1.0)])


def _mean(values):
    non_missing = [value for value in values if value is not None and not isnan(value)]
    return fmean(non_missing) if non_missing else None


def _mode(values):
    counts = Counter(value for value in values if value is not None)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


@few_examples
@given(
    st.lists(st.tuples(small, small, small), min_size=4, max_size=8),
    st.lists(st.tuples(small, small, amounts), min_size=3, max_size=10),
    st.lists(st.tuples(small, small), max_size=10),
)
def test_rollup_matches_join_then_aggregate(
    table, child_rows, first_detail, second_detail
):
    joined_by_key = defaultdict(list)
    for key, join_key, child_value in child_rows:
        matches = [
            [row[1:] for row in detail if join_key is not None and row[0] == join_key]
            or [(None,) * width]
            for detail, width in ((first_detail, 2), (second_detail, 1))
        ]
        joined_by_key[key] += [
            (child_value, *left, *right) for left, right in product(*matches)
        ]
    agg_funcs = (_mode, _mode, _mean, _mode)
    expected = [
        (key, *(agg_func(column) for agg_func, column in zip(agg_funcs, zip(*rows))))
        for key, rows in joined_by_key.items()
    ]

    detail_dfs = [
        table("link int, b int, x double", first_detail),
        table("link int, c int", second_detail),
    ]
    child_df = table("k int, link int, a int", child_rows)
    assert_rows(rollup_child(child_df, detail_dfs, "k", "link", "typed"), expected)


def test_rollup_rejects_column_name_collisions(table):
    child_df = table("k int, link int, a int", [])
    detail_df = table("link int, a int", [])
    with pytest.raises(ValueError, match="share"):
        rollup_child(child_df, [detail_df], "k", "link", "mean")


def test_mean_is_bitwise_identical_across_partitionings(spark):
    df = spark.range(20_000).selectExpr(
        "id % 20 AS k", "sqrt(id) * pow(10, id % 7 - 3) AS v"
    )
    means = (
        collapse_duplicates(df.repartition(n), ["k"], "mean").collect()
        for n in (1, 3, 8)
    )
    assert len({frozenset(rows) for rows in means}) == 1
