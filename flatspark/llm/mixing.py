"""Mixes sources to target weights by systematic sampling.

Within a source every document expects the same number of copies: the source's
target over its size. Copies are summed along the documents and one random
offset is added; a document is taken once for each whole number
that its stretch of the sum crosses. One half of the documents stands in rising
order and the other, after it, in falling order: neighbours have about the same
size and errors on the way up cancel those on the way down, so the words taken
stay near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_TURN = 1 << 50  # the falling half stands below this place, the rising half above 0


def word_count(text: Column) -> Column:
    """Number of words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """Targets of ``source, source_size``: shares of the whole by weight, at most ``most_copies`` times a source's size.

    Sources take the weights in turn, by code point with null last. What a
    capped source cannot take is shared among the others by weight. That has
    one solution: ordered by size over weight, a first part of the sources is
    capped and the rest share what is left. One row per source is windowed,
    never a row per document.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * most_copies
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levelled = sizes.withColumn("weight", weight).withColumn("level", left / weights_left)
    open_level = F.min(F.when(cap > F.col("level") * F.col("weight"), F.struct(F.col("source_size") / F.col("weight"), "level")))
    return levelled.withColumn("level", open_level.over(everything)["level"]).select(
        "source",
        "source_size",
        F.least(cap.cast("double"), F.coalesce(F.col("level") * F.col("weight"), cap.cast("double"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 1, splits: int = 256
) -> DataFrame:
    """Add ``size, source_size, target, copies`` to every document.

    Null text has size 0; null is a source of its own; documents without words
    are taken as often as their neighbours, which adds nothing. Rows that
    repeat count as documents of their own. Columns of ``docs`` with the names
    of the added ones are replaced. The order depends on ids and texts only, so
    a rerun takes the same copies.

    Positions within a source come from counts per (source, size, split), so no
    task sees more than one split of equal-sized documents.
    """
    rows = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    falling = F.shiftright(order, 32) % 2 != 0
    rows = rows.withColumns({
        "_order": order,
        "_split": F.pmod(order, F.lit(splits)).cast("int"),
        "_at": F.when(falling, F.lit(_TURN) - F.col("size")).otherwise(F.col("size")),
    })
    keys = ["source", "_at", "_split"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    by_size = counts.groupBy("source", "_at").agg(F.sum("_n").alias("_of_size"))
    size = F.least("_at", F.lit(_TURN) - F.col("_at"))
    sizes = by_size.groupBy("source").agg(F.sum(size * F.col("_of_size")).alias("source_size"))
    earlier = lambda *part, by: Window.partitionBy(*part).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    before_size = F.coalesce(F.sum("_of_size").over(earlier("source", by="_at")), F.lit(0))
    before_split = F.coalesce(F.sum("_n").over(earlier("source", "_at", by="_split")), F.lit(0))
    same = lambda a, b, names: [a[c].eqNullSafe(b[c]) for c in names]
    starts = by_size.withColumn("_before", before_size).drop("_of_size")
    targets = source_targets(sizes, weights, most_copies)
    starts = starts.join(targets, same(starts, targets, ["source"])).drop(targets["source"])
    counts = counts.withColumn("_start", before_split).drop("_n")
    starts = counts.join(starts, same(counts, starts, ["source", "_at"])).drop(starts["source"], starts["_at"])
    within = F.row_number().over(Window.partitionBy(*keys).orderBy("_order", "doc_id")) - 1
    placed = rows.withColumn("_within", within)
    placed = placed.join(starts, same(placed, starts, keys)).drop(*[starts[c] for c in keys])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    place = F.col("_before") + F.col("_start") + F.col("_within")
    copies = F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset)
    return placed.withColumn("copies", F.least(copies, F.lit(most_copies)).cast("long")).drop(
        "_order", "_split", "_at", "_before", "_start", "_within"
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with weights 1, 2 and 3 takes from each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix_sources(docs.select("doc_id", "text", "source")).select("doc_id", "size", "source_size", "target", taken)
