import math

import pytest
from pyspark.sql.functions import col, spark_partition_id

from loanloom.operators.sampling import (
    MissingClassError,
    class_balance,
    count_classes,
    oversample,
    rebalance,
    replicate_rows,
    split,
    split_then_oversample,
    undersample,
    with_split_name,
)
from loanloom.queries.sampling import random_row_split
from tests.comparing import assert_rows


@pytest.fixture
def classes(table):
    def build(positives: int, negatives: int):
        return table(
            "id int, y int", enumerate([1] * positives + [0] * negatives + [None, 2])
        )

    return build


def sizes(df) -> tuple[int, int, int]:
    counts = count_classes(df, "y")
    return counts.positives, counts.negatives, counts.others


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_rows_are_replicated_or_removed(table):
    df = table("n int", [0, 1, 3])
    assert_rows(replicate_rows(df, df.n, "copy"), [(1, 0), (3, 0), (3, 1), (3, 2)])


@pytest.mark.parametrize(
    ("given", "expected"), [((3, 11), (9, 11, 0)), ((5, 2), (5, 2, 0))]
)
def test_oversampling_rounds_down_but_keeps_every_positive(classes, given, expected):
    assert sizes(oversample(classes(*given), "y")) == expected


def test_oversampling_distributes_rare_class_across_partitions(spark):
    df = spark.range(50_502).withColumn("y", (col("id") == 0).cast("int"))
    sampled_df = oversample(df, "y", copy_no="copy")
    assert sizes(sampled_df) == (50_501, 50_501, 0)
    positives = (
        sampled_df.withColumn("task", spark_partition_id()).filter("y = 1").collect()
    )
    assert sorted(row.copy for row in positives) == list(range(50_501))
    assert len({row.task for row in positives}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("id_cols", [["id"], None])
def test_undersampling_approximately_balances_classes(classes, id_cols):
    positives, negatives, others = sizes(
        undersample(classes(300, 2700), "y", id_cols=id_cols)
    )
    assert (positives, others) == (300, 0)
    assert 240 < negatives < 360
    assert sizes(undersample(classes(5, 2), "y", id_cols=id_cols)) == (5, 2, 0)


def test_undersampling_depends_on_seed_not_partitioning(classes):
    df = classes(50, 450)
    sampled_ids = ids(undersample(df, "y", 1, ["id"]))
    assert sampled_ids == ids(undersample(df.repartition(7), "y", 1, ["id"]))
    assert sampled_ids != ids(undersample(df, "y", 2, ["id"]))


@pytest.mark.parametrize("given", [(0, 4), (4, 0)])
def test_missing_class_raises(classes, given):
    for method in ("undersample", "oversample"):
        with pytest.raises(MissingClassError, match="both classes"):
            rebalance(classes(*given), "y", method)
    with pytest.raises(MissingClassError):
        split_then_oversample(classes(*given), "y", ["id"])


def test_rebalance_rejects_unknown_method(classes):
    with pytest.raises(ValueError, match="synthetic"):
        rebalance(classes(1, 1), "y", "synthetic")


def test_class_ratio_is_zero_when_other_class_is_missing(classes):
    assert_rows(
        class_balance(classes(0, 4), "y"), [(0, 4, 0.0), (None, 1, None), (2, 1, None)]
    )


@pytest.mark.parametrize("id_cols", [["id"], None])
def test_splits_are_disjoint_and_complete(classes, id_cols):
    df = classes(198, 1800)
    splits = [ids(split_df) for split_df in split(df, (3, 1, 1), id_cols=id_cols)]
    assert sorted(sum(splits, [])) == ids(df)
    assert [len(split_ids) for split_ids in splits] == pytest.approx(
        [1200, 400, 400], abs=80
    )


def test_split_by_id_keeps_copies_in_same_split(classes):
    df = oversample(classes(20, 200), "y")
    train_df, test_df = split(df.repartition(5), id_cols=["id"])
    assert not set(ids(train_df)) & set(ids(test_df))
    assert ids(train_df) == ids(
        with_split_name(df, ["id"]).filter("split_name = 'train'")
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_random_row_split_assigns_copies_independently(spark, request, folder):
    rows = random_row_split(spark, request.getfixturevalue(folder)).collect()
    positives, negatives = ([row for row in rows if row.target == y] for y in (1, 0))
    copies = len(negatives) // len(positives)
    assert len(positives) + len(negatives) == len(rows)
    for class_rows, n_copies in ((positives, copies), (negatives, 1)):
        assert all(
            r.n_copies == r.train_copies + r.test_copies == n_copies for r in class_rows
        )
        total = n_copies * len(class_rows)
        assert abs(
            sum(r.train_copies for r in class_rows) - 0.8 * total
        ) <= 2 * math.sqrt(total)

    overlap_prob = 1 - 0.8**copies - 0.2**copies
    overlap_count = sum(1 for row in positives if row.train_copies and row.test_copies)
    stddev = math.sqrt(len(positives) * overlap_prob * (1 - overlap_prob))
    assert abs(overlap_count - len(positives) * overlap_prob) <= 4 * stddev
