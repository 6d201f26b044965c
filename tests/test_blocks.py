"""Test that sums over cached blocks are correct and are reduced before they reach the driver."""

import numpy as np
import pytest

from loanloom.learning import blocks as blocks_module
from loanloom.learning.blocks import Blocks, AggregateSpec


def test_multilevel_aggregation_of_large_sums_preserves_order(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "_FAN_IN", 2)
    df = spark.range(50, numPartitions=5).filter("id >= 10")
    blocks = Blocks.of(
        df.selectExpr("0d as label", "1d as weight", "double(id) as value")
    )
    aggregate_specs = [AggregateSpec(100_000, np.max), AggregateSpec(100_000, np.sum)]
    actual = blocks.sum(
        lambda block: [np.full(100_000, block.features.sum())] * 2, aggregate_specs
    )
    blocks.release()
    assert actual == [1180, 118_000_000]
