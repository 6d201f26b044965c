import datetime
from collections import Counter
from math import nan

import pytest
from pyspark.sql.functions import col, desc, when

from loanloom.operators.encode import (
    MAX_BROADCAST_BYTES,
    CategoryDictionary,
    index_strings,
)
from loanloom.operators.impute import ColumnRoles, impute, impute_by_role
from loanloom.operators.preprocess import Preprocessor
from loanloom.operators.ranking import add_row_numbers
from tests.comparing import assert_rows


def test_indexes_by_descending_frequency_with_unknowns_last(table):
    train_df = table(
        "s string, id int", [("b", 1), ("b", 2), ("c", 3), ("a", 4), (None, 5)]
    )
    encoded_df, dictionary = index_strings(train_df)
    assert encoded_df.dtypes == [("id", "int"), ("s_indexed", "int")]
    assert_rows(encoded_df, [(1, 0), (2, 0), (3, 2), (4, 1), (5, 3)])
    assert_rows(dictionary.transform(table("s string", ["z", "a"])), [(3,), (1,)])


def test_encodes_all_null_column_as_zero(table):
    encoded_df, _ = index_strings(table("s string", [None, None]))
    assert_rows(encoded_df, [(0,), (0,)])


def test_index_strings_is_noop_without_string_columns(table):
    encoded_df, dictionary = index_strings(table("n int", [1]))
    assert (encoded_df.columns, dictionary.entries.count()) == (["n"], 0)


def test_raises_when_indexed_column_already_exists(table):
    with pytest.raises(ValueError, match="s_indexed"):
        index_strings(table("s string, s_indexed int", [("a", 1)]))


@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_large_saved_dictionary_encodes_identically_with_broadcast_or_shuffle_join(
    spark, table, configure, tmp_path, broadcast_bytes
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.loanloom.hotKeyRows": 50,
        }
    )
    words = ["hot"] * 400 + [None] * 200 + [f"w{n * n % 311}" for n in range(600)]
    counts = Counter(word for word in words if word is not None)
    ranked_words = sorted(counts, key=lambda word: (-counts[word], word)) + [None]
    df = table("id int, s string", enumerate(words)).repartition(5)

    CategoryDictionary.fit(df).save(str(tmp_path / "codes"))
    encoded_df = CategoryDictionary.load(spark, str(tmp_path / "codes")).transform(
        df, broadcast_bytes
    )
    assert_rows(encoded_df, enumerate(map(ranked_words.index, words)))
    assert ("_salt" in encoded_df._jdf.queryExecution().toString()) == (
        broadcast_bytes == 0
    )


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(1000).withColumn("odd", when(col("id") % 2 == 1, "yes"))
    numbered_df = add_row_numbers(df, [desc("id")], "number", by=["odd"])
    assert_rows(numbered_df.drop("odd"), [(n, (999 - n) // 2) for n in range(1000)])


def test_imputation_strategy_depends_on_column_role(table):
    df = table(
        "label int, code int, count int, size double, child int",
        [
            (0, 0, 4, 1.0, 5),
            (0, 0, 4, 2.0, 5),
            (1, 2, 9, 6.0, 5),
            (None, None, None, nan, None),
        ],
    )
    imputed_df, fills = impute_by_role(
        df, ColumnRoles(["label"], codes=["code"], children=["code", "child"])
    )
    assert imputed_df.dtypes == df.dtypes
    assert_rows(imputed_df.filter("label IS NULL"), [(None, 2, 4, 3.0, 0)])
    assert [(fill.rule, fill.missing_rows) for fill in fills.values()] == [
        ("max", 1),
        ("mode", 1),
        ("mean", 1),
        ("zero", 1),
    ]


def test_imputes_all_missing_column_with_zero(table):
    df = table("a int, b int, c double", [(None, None, nan)])
    imputed_df, _ = impute(df, {"a": "max", "b": "mode", "c": "mean"})
    assert_rows(imputed_df, [(0, 0, 0.0)])


def test_rejects_unknown_imputation_strategy(table):
    with pytest.raises(ValueError, match="median"):
        impute(table("a int", [1]), {"a": "median"})


def test_saved_preprocessor_uses_only_training_statistics(spark, table, tmp_path):
    schema = (
        "id int, kind string, size double, big bigint, day date, ok boolean, rare int"
    )
    day = datetime.date(2020, 2, 29)
    big_int = 2**60 + 1
    train_df = table(
        schema,
        [(1, "a", 0.1, big_int, day, True, None), (2, "b", 0.2, big_int, day, True, 1)],
    )
    Preprocessor.fit(train_df, untouched=["id"]).save(str(tmp_path / "state"))

    test_df = table(
        schema, [(3, "new", nan, None, None, None, 7), (4, "b", 9.0, 1, day, False, 7)]
    )
    assert_rows(
        Preprocessor.load(spark, str(tmp_path / "state")).transform(test_df),
        [(3, 0.15, big_int, day, True, 2), (4, 9.0, 1, day, False, 1)],
    )


def test_preprocessor_load_rejects_incomplete_state(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Preprocessor.load(spark, str(tmp_path))
