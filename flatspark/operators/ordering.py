"""Running values within a group, without putting a whole group in one task.

``Window.partitionBy(group)`` sends every row of a group to one task, so a
source or person holding a third of all rows would be handled by a single
core. Here rows are range-partitioned on (group, order): a hot group is cut
into many contiguous pieces. Each piece is scanned locally, and a small
per-piece summary carries what came before into the next pieces of the same
group. Only the summary (one row per piece and group) is windowed by group,
and a group spans at most as many pieces as there are partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatspark.sources.storage import stored


def prior_in_group(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, kind: str = "max", name: str = "prior"
) -> DataFrame:
    """Add column ``name`` computed over the rows strictly before each row in its group.

    ``kind='max'``: the greatest ``value`` among earlier rows. ``kind='last'``:
    ``value`` of the immediately preceding row. ``kind='sum'``: the sum of
    ``value`` over earlier rows. ``order`` must be unique within a group. Null
    when there is no earlier row.
    """
    if kind not in ("max", "last", "sum"):
        raise ValueError("kind must be 'max', 'last' or 'sum'")
    group, order = list(group), list(order)
    # Stored, since the boundaries come from a sample: a second evaluation could cut other pieces.
    r = stored(df.repartitionByRange(*group, *order).withColumn("_piece", F.spark_partition_id()), "ordered-pieces")
    local_w = Window.partitionBy("_piece", *group).orderBy(*order)
    earlier = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    if kind == "max":
        local = F.max(value).over(local_w.rowsBetween(Window.unboundedPreceding, -1))
        summary = r.groupBy("_piece", *group).agg(F.max(value).alias("_s"))
        carry = summary.select("_piece", *group, F.max("_s").over(earlier).alias("_carry"))
        combined = F.greatest(F.col("_local"), F.col("_carry"))
    elif kind == "sum":
        local = F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, -1))
        summary = r.groupBy("_piece", *group).agg(F.sum(value).alias("_s"))
        carry = summary.select("_piece", *group, F.sum("_s").over(earlier).alias("_carry"))
        combined = F.coalesce(F.col("_local") + F.col("_carry"), F.col("_local"), F.col("_carry"))
    else:
        local = F.lag(value).over(local_w)
        summary = r.groupBy("_piece", *group).agg(F.max_by(value, F.struct(*order)).alias("_s"))
        carry = summary.select("_piece", *group, F.last("_s", ignorenulls=True).over(earlier).alias("_carry"))
        combined = F.coalesce(F.col("_local"), F.col("_carry"))
    scanned = r.withColumn("_local", local)
    out = scanned.join(carry, ["_piece", *group], "left").withColumn(name, combined)
    return out.drop("_piece", "_local", "_carry")
