"""Approximate aggregates whose cost doesn't depend on how many values a group has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_estimate(value: Column, log2_size: int = 14) -> Column:
    """Aggregate: distinct non-null values, from one HyperLogLog sketch of 2^``log2_size`` registers.

    With the default, nearly exact for small groups and about 1 % off for large ones.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, log2_size))
