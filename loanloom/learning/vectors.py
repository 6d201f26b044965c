"""Assemble feature columns into MLlib vectors."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame

from loanloom.functions.values import nan_to_null

FEATURES_COL = "features"


def split_incomplete_rows(
    df: DataFrame, cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into complete rows and rows with a null or NaN in any of ``cols``."""
    is_complete = reduce(
        operator.and_, (nan_to_null(df.schema[name]).isNotNull() for name in cols)
    )
    return df.filter(is_complete), df.filter(~is_complete)


def assemble(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Assemble ``cols``, in order, into a ``features`` vector column. Fails on null or NaN."""
    return VectorAssembler(inputCols=list(cols), outputCol=FEATURES_COL).transform(df)


def slice_features(
    df: DataFrame, all_cols: Sequence[str], selected_cols: Sequence[str]
) -> DataFrame:
    """Slice feature vectors assembled from ``all_cols`` down to ``selected_cols``."""
    if list(selected_cols) == list(all_cols):
        return df
    indices = [all_cols.index(name) for name in selected_cols]
    slicer = VectorSlicer(inputCol="_packed", outputCol=FEATURES_COL, indices=indices)
    return slicer.transform(df.withColumnRenamed(FEATURES_COL, "_packed")).drop(
        "_packed"
    )
