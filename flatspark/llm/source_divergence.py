"""Ranks what sets each source of a language apart: other sources by distance, and its own telling terms.

Every term has a share in a source and in the language, smoothed by one count.
How far two shares are apart depends on the two counts alone, and there are far
fewer pairs of counts than terms. So terms are gathered into cells of equal
counts, the distance is worked out once for a cell, and only the cells that
reach the top ranks are turned back into terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatspark.sources.storage import stored

# Letters of the alphabet in lower case, bytes of other characters as they are, spaces for the rest.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
SCALE = 1_000_000_000


def _count_terms(batches: Iterator[pa.RecordBatch], text_bytes: int = 1 << 25) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term by language and source, and documents that have it, gathered over many texts."""
    counts, documents, size = defaultdict(Counter), defaultdict(Counter), 0

    def gathered() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            holders = documents[lang, source]
            columns = [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string())]
            columns += [pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64())]
            columns.append(pa.array([holders[t] for t in terms], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])
        counts.clear(), documents.clear()

    for batch in batches:
        keys = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for key, text in zip(keys, batch.column("text").cast(pa.binary())):
            data = text.as_py()
            terms = data.translate(_LETTERS).split()
            # A group is known even if it has no terms: its empty term is dropped later.
            counts[key].update(terms or [b""])
            documents[key].update(set(terms))
            size += len(data)
            if size > text_bytes:
                yield from gathered()
                size = 0
    yield from gathered()


def _shared_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many terms have count ``x`` in source ``a`` and ``y`` in ``b``, for sources that share terms."""
    for batch in batches:
        used = batch.column("used")
        sizes = np.diff(used.offsets.to_numpy())
        source, n = (used.flatten().field(i).to_numpy() for i in (0, 1))
        place = np.arange(len(source))
        start = np.repeat(np.cumsum(sizes) - sizes, sizes)
        # An entry is paired with those before it in the same term, some million pairs at a time.
        before = place - start
        upto, at = np.cumsum(before), 0
        while at < len(before):
            end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + 2_000_000, "right")))
            times = before[at:end]
            right = np.repeat(place[at:end], times)
            left = np.arange(len(right)) - np.repeat(np.cumsum(times) - times, times) + start[right]
            at = end
            if len(right):
                cells = np.stack([source[left], source[right], n[left], n[right]])
                cells = cells[:, np.lexsort(cells)]
                first = np.flatnonzero(np.concatenate(([True], (cells[:, 1:] != cells[:, :-1]).any(axis=0))))
                m = np.diff(np.concatenate((first, [cells.shape[1]])))
                columns = [pa.array(c, pa.int64()) for c in [*cells[:, first], m]]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "x", "y", "m"])


def _share(n: str, total: str, terms: str) -> Column:
    """A count's share in billionths, smoothed, from 1; exact at any size."""
    return F.expr(f"1 + (cast({n} + 1 AS decimal(28,0)) * {SCALE}) div cast({total} + {terms} AS decimal(28,0))")


_DISTANCE = "((p - q) * (p - q)) div q"


def kept_terms(docs: DataFrame, least_documents: int = 3) -> tuple[DataFrame, DataFrame]:
    """Terms by source, ``lang, source, term, n, lang_n``, and groups, ``lang, source, total, lang_total, terms``.

    A term stays if ``least_documents`` of its language have it. Groups without
    any such term have a row too.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    counted = stored(counted, "terms-by-source")
    common = counted.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("d"))
    common = common.where(F.col("d") >= least_documents).drop("d")
    terms = stored(counted.drop("documents").join(common, ["lang", "term"]), "kept-terms")
    of_source = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = terms.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang")
    of_lang = of_lang.agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    groups = counted.select("lang", "source").distinct()
    groups = groups.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").fillna(0)
    return terms, stored(groups, "source-groups")


def telling_terms(terms: DataFrame, groups: DataFrame, ranks: int = 200) -> DataFrame:
    """The terms that a source uses more than its language, ``lang, source, item, value, rank``, up to ``ranks``."""
    cells = terms.groupBy("lang", "source", "n", "lang_n").agg(F.count(F.lit(1)).alias("m"))
    cells = cells.join(groups, ["lang", "source"]).withColumns({
        "p": _share("n", "total", "terms"), "q": _share("lang_n", "lang_total", "terms")
    })
    cells = stored(cells.where("p > q").select("lang", "source", "n", "lang_n", "m", F.expr(_DISTANCE).alias("value")), "term-cells")
    group = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Every value has a term at least, so no more values than ranks can matter.
    values = cells.groupBy("lang", "source", "value").agg(F.sum("m").alias("m"))
    values = values.withColumn("place", F.row_number().over(group)).where(F.col("place") <= ranks)
    before = F.coalesce(F.sum("m").over(group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("before", before).where(F.col("before") < ranks).drop("m", "place")
    chosen = terms.join(cells.drop("m").join(values, ["lang", "source", "value"]), ["lang", "source", "n", "lang_n"])
    within = F.row_number().over(Window.partitionBy("lang", "source", "value").orderBy("term"))
    ranked = chosen.withColumn("within", within).where(F.col("within") <= ranks)
    rank = (F.col("before") + F.col("within")).cast("int")
    return ranked.select("lang", "source", F.col("term").alias("item"), "value", rank.alias("rank")).where(rank <= ranks)


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """How far every other source of the language is from a source: ``lang, source, item, value, rank``.

    The distance sums over all terms of the language, most of which one or both
    of two sources lack. Only terms that both have are paired. How many terms
    have a count here and none there follows from how many have it here at all.
    """
    groups = stored(groups.withColumn("number", F.monotonically_increasing_id()), "numbered-sources")
    numbered = terms.join(groups.select("lang", "source", "number"), ["lang", "source"])
    counts = numbered.groupBy("number", "n").agg(F.count(F.lit(1)).alias("m"))
    used = numbered.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("number", "n"))).alias("used"))
    shared = used.select("used").mapInArrow(_shared_cells, "a long, b long, x long, y long, m long")
    shared = shared.groupBy("a", "b", "x", "y").agg(F.sum("m").alias("m"))
    one = groups.select("lang", "terms", F.col("number").alias("a"), F.col("total").alias("total_a"))
    other = groups.select("lang", F.col("number").alias("b"), F.col("total").alias("total_b"))
    pairs = stored(one.join(other, "lang").where("a < b").drop("lang"), "source-pairs")
    here = pairs.join(counts.withColumnRenamed("number", "a"), "a")
    there = pairs.join(counts.withColumnRenamed("number", "b"), "b")
    cells = [
        shared.selectExpr("a", "b", "stack(4, x, y, m, x, 0L, -m, 0L, y, -m, 0L, 0L, m) AS (x, y, m)"),
        here.selectExpr("a", "b", "stack(2, n, 0L, m, 0L, 0L, -m) AS (x, y, m)"),
        there.selectExpr("a", "b", "stack(2, 0L, n, m, 0L, 0L, -m) AS (x, y, m)"),
        pairs.selectExpr("a", "b", "0L AS x", "0L AS y", "terms AS m"),
    ]
    cells = cells[0].union(cells[1]).union(cells[2]).union(cells[3]).groupBy("a", "b", "x", "y").agg(F.sum("m").alias("m"))
    cells = cells.where("m > 0").join(pairs, ["a", "b"]).withColumns({
        "here": _share("x", "total_a", "terms"), "there": _share("y", "total_b", "terms")
    })
    both = cells.selectExpr("m", "stack(2, a, b, here, there, b, a, there, here) AS (a, b, p, q)")
    sums = both.groupBy("a", "b").agg(F.sum(F.expr(_DISTANCE).cast("decimal(20,0)") * F.col("m")).alias("value"))
    every = pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)").join(sums, ["a", "b"], "left")
    named = every.join(groups.select("lang", "source", F.col("number").alias("a")), "a")
    named = named.join(groups.select(F.col("source").alias("item"), F.col("number").alias("b")), "b")
    value = F.coalesce("value", F.lit(Decimal(0))).cast("long")
    named = named.select("lang", "source", "item", value.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return named.withColumn("rank", rank)


def audit_sources(docs: DataFrame, least_documents: int = 3, ranks: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Terms are runs of letters and of characters beyond ASCII; only A to Z are
    lower-cased. In part ``pair`` the items are the other sources of the
    language, furthest first; in part ``term``, the terms that the source uses
    more than its language does, up to ``ranks``. Equal values stand in order of
    the item's UTF-8 bytes. Null ``lang``, ``source`` and ``text`` are empty
    strings; rows that repeat count each; other columns are ignored. A language
    in which no term is in ``least_documents`` documents has distances of 0.
    """
    terms, groups = kept_terms(docs, least_documents)
    parts = {"pair": source_distances(terms, groups), "term": telling_terms(terms, groups, ranks)}
    labelled = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items()]
    return labelled[0].union(labelled[1])


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets the sources of each language in the documents apart."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
