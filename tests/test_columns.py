from math import nan

import pytest
from pyspark.sql.types import NumericType

from loanloom.operators.columns import (
    get_columns_by_type,
    row_sum,
    suffix_collisions,
    suffix_columns,
    to_long,
    union_all,
)
from tests.comparing import assert_rows


def test_get_columns_by_type_preserves_schema_order(table):
    df = table("id bigint, b double, s string, a int", [])
    assert get_columns_by_type(df, NumericType, exclude=["id"]) == ["b", "a"]


def test_row_sum_propagates_nulls(table):
    flags_df = table("id int, a int, b int, c int", [(1, 1, 0, 1), (2, 1, None, 1)])
    assert_rows(row_sum(flags_df, ["a", "b", "c"], "total"), [(1, 2), (2, None)])


def test_suffixes_only_colliding_columns(table):
    right_df = table("id int, a int, b int", [])
    assert suffix_collisions(right_df, ["id", "a"], keys=["id"]).columns == [
        "id",
        "a_prev",
        "b",
    ]


def test_raises_when_suffixed_column_already_exists(table):
    with pytest.raises(ValueError, match="a_prev"):
        suffix_collisions(
            table("id int, a int", []), ["id", "a", "a_prev"], keys=["id"]
        )
    with pytest.raises(ValueError, match="a_x"):
        suffix_columns(table("a int, a_x int", []), ["a"], "_x")


def test_union_all_matches_by_name_widens_types_and_keeps_duplicates(table):
    first_df = table("a int, b int", [(1, 2), (1, 2)])
    second_df = table("b double, a int", [(0.5, 3)])
    assert_rows(union_all([first_df, second_df]), [(1, 2.0), (1, 2.0), (3, 0.5)])


def test_to_long_converts_nan_to_null(table):
    wide_df = table("id int, n int, x double", [(1, 4, nan)])
    assert_rows(to_long(wide_df, ["id"]), [(1, "n", 4.0), (1, "x", None)])
