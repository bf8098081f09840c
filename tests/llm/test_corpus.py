"""Tests for materializing intermediate operator results."""

from saleslens.llm.corpus import materialize_compacted
from tests.compare import assert_rows


def test_compacts_small_partitions_into_one_file(spark):
    actual = materialize_compacted(spark.range(0, 1000, numPartitions=20), "numbers")
    assert len(actual.inputFiles()) == 1
    assert_rows(actual, [(i,) for i in range(1000)])
