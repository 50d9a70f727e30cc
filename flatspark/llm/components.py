"""Connected components of a link table, by repeated joins.

Every round points each node's larger neighbours at its smallest one, then
does the same among smaller neighbours, so chains shorten by a constant factor
and hubs never gather their neighbours in one task: both steps are grouped
minima and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatspark.sources.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node, component`` for every node of ``links``; the component is its smallest node.

    Links may repeat and may point at themselves. Links with a null end are
    ignored. An empty table gives an empty result.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct()
    edges = stored(edges, "components")
    before = None
    while True:
        # Larger neighbours of every node move to the smallest node of its neighbourhood.
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Smaller neighbours of every node, and the node itself, move to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def linked_groups(things: DataFrame, links: DataFrame) -> DataFrame:
    """Groups of ``key, copies, first_id`` under links ``key, links, linked_to``: ``key, n_links, group_id``.

    Copies of a thing link with one another, and ``group_id`` is the smallest
    ``first_id`` that links reach.
    """
    group = connected_components(links, "key", "linked_to").withColumnsRenamed({"node": "key", "component": "group"})
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    known = things.select("key", "copies", "first_id").join(counted, "key", "left").join(group, "key", "left")
    known = known.withColumn("group", F.coalesce("group", "key"))
    least = known.groupBy("group").agg(F.min("first_id").alias("group_id"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    return known.join(least, "group").select("key", n_links.alias("n_links"), "group_id")
