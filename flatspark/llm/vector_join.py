"""Joins embeddings whose cosine is at least 0.9, in epsilon grid order.

Unit vectors with that cosine lie within a fixed distance of each other. Space
is cut into cells of that width along the leading principal axes, and vectors
are sorted by cell. Intervals of the sorted sequence are joined recursively: a
pair of intervals is given up when their bounding boxes are further apart than
the distance, else it is split into the pairs of its parts, down to blocks
whose vectors are compared with one another.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.llm.blocks import joined_labels, per_unit
from flatspark.llm.components import linked_groups
from flatspark.sources.storage import materialize

FAN = 16


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, count: int, sample: int) -> np.ndarray:
    """Leading axes of a sample of the vectors of the commonest length.

    Links don't depend on the axes, only how many blocks can be skipped, so a
    bounded sample will do.
    """
    rows = [r["vector"] for r in vectors.orderBy(F.xxhash64("key")).limit(sample).select("vector").collect()]
    if not rows:
        return np.zeros((0, count))
    length = max({len(r) for r in rows}, key=[len(r) for r in rows].count)
    same = _units(np.array([r for r in rows if len(r) == length]))
    return np.linalg.svd(same - same.mean(axis=0), full_matrices=False)[2][:count].T


def _places(vectors: list[np.ndarray], axes: np.ndarray) -> np.ndarray:
    """Coordinates on the axes; vectors of another length are at 0, which no distance rules out."""
    out = np.zeros((len(vectors), axes.shape[1]))
    fit = [i for i, v in enumerate(vectors) if len(v) == len(axes)]
    if fit:
        out[fit] = _units(np.stack([vectors[i] for i in fit])) @ axes
    return out


def _cells(axes: np.ndarray, width: float) -> Callable:
    def cells(vectors: pa.Array) -> pa.Array:
        places = _places([v.values.to_numpy() for v in vectors], axes)
        return pa.array(list(np.floor(places / width).astype(np.int32)), pa.list_(pa.int32()))

    return cells


def _cut(axes: np.ndarray, size: int, most: int) -> Callable:
    """Cut a sorted partition into blocks: one row each, with the bounding box and the packed vectors."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, held = 0, None
        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
            while held.num_rows > size:
                yield block(held.slice(0, size), n)
                n, held = n + 1, held.slice(size)
        if held and held.num_rows:
            yield block(held, n)

    def block(rows: pa.Table, n: int) -> pa.RecordBatch:
        vectors = [v.values.to_numpy() for v in rows["vector"]]
        places = _places(vectors, axes)
        low = places.min(axis=0) if places.shape[1] else np.zeros(0)
        high = places.max(axis=0) if places.shape[1] else np.zeros(0)
        names = ["block", "low_place", "high_place", "keys", "copies", "lengths", "vectors"]
        packed = [rows["key"].to_numpy(), rows["copies"].to_numpy(), np.array([len(v) for v in vectors], np.int64)]
        return pa.RecordBatch.from_arrays([
            pa.array([rows["part"][0].as_py() * most + n], pa.int64()), pa.array([low]), pa.array([high]),
            *[pa.array([x.tobytes()], pa.binary()) for x in (*packed, np.concatenate(vectors).astype(np.float64))],
        ], names)

    return cut


def near_intervals(blocks: DataFrame, distance: float, top: int) -> DataFrame:
    """Pairs ``a, b`` of blocks whose boxes are within ``distance``, found from the whole sequence downwards."""
    boxes = blocks.select("block", "low_place", "high_place")
    pairs = blocks.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    axes = range(len(boxes.first()["low_place"])) if not boxes.isEmpty() else ()
    for level in range(top - 1, -1, -1):
        own = F.floor(F.col("block") / FAN**level).alias("id")
        box = [F.min(F.col("low_place")[i]).alias(f"low{i}") for i in axes] + [F.max(F.col("high_place")[i]).alias(f"high{i}") for i in axes]
        parts = boxes.groupBy(own).agg(F.array(*box[: len(axes)]).alias("low"), F.array(*box[len(axes) :]).alias("high"))
        parts = parts.withColumn("parent", F.floor(F.col("id") / FAN))
        left = parts.select(F.col("parent").alias("a"), F.col("id").alias("a_id"), F.col("low").alias("a_low"), F.col("high").alias("a_high"))
        right = parts.select(F.col("parent").alias("b"), F.col("id").alias("b_id"), F.col("low").alias("b_low"), F.col("high").alias("b_high"))
        gap = lambda i: F.greatest(F.lit(0.0), F.col("a_low")[i] - F.col("b_high")[i], F.col("b_low")[i] - F.col("a_high")[i])
        apart = sum((gap(i) * gap(i) for i in axes), F.lit(0.0))
        pairs = pairs.join(left, "a").join(right, "b").where((F.col("a_id") <= F.col("b_id")) & (apart <= distance**2 * (1 + 1e-9)))
        pairs = pairs.select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    return pairs


def _compare(cosine: float, rows_at_once: int = 512) -> Callable:
    def compare(unit: pa.Table) -> pa.Table | None:
        keys, copies, lengths = (
            [np.frombuffer(b.as_py(), np.int64) for b in unit[name]] for name in ("keys", "copies", "lengths")
        )
        packed = [np.frombuffer(b.as_py(), np.float64) for b in unit["vectors"]]
        n, offset = sum(map(len, keys)), len(keys[0]) if len(keys) > 1 else 0
        links, rows, columns = np.zeros(n, np.int64), [], []
        for length in np.intersect1d(lengths[0], lengths[-1]):
            at = [np.flatnonzero(x == length) for x in (lengths[0], lengths[-1])]
            a, b = (
                _units(v[np.repeat(x == length, x)].reshape(-1, length)) for v, x in ((packed[0], lengths[0]), (packed[-1], lengths[-1]))
            )
            for i in range(0, len(a), rows_at_once):
                alike = a[i : i + rows_at_once] @ b.T >= cosine
                if not offset:
                    alike[np.arange(len(alike)), np.arange(i, i + len(alike))] = False
                r, c = np.nonzero(alike)
                r, c = at[0][r + i], at[1][c]
                links += np.bincount(r, copies[-1][c], n).astype(np.int64)
                if offset:
                    links += np.bincount(c + offset, copies[0][r], n).astype(np.int64)
                # Of a dense part, the links to its smallest place keep it connected.
                label = joined_labels(r, c + offset, n)
                tied = np.flatnonzero(label != np.arange(n))
                rows.append(tied), columns.append(label[tied])
        if not links.any():
            return None
        label = joined_labels(np.concatenate(rows), np.concatenate(columns), n)
        every, linked = np.concatenate(keys), np.flatnonzero(links)
        return pa.table({"key": every[linked], "links": links[linked], "linked_to": every[label[linked]]})

    return compare


def join_vectors(vectors: DataFrame, cosine: float = 0.9, axes: int = 4, block: int = 4096, sample: int = 4096) -> DataFrame:
    """One row per vector of ``vec_id, embedding``: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors of the same length with at least this
    cosine, in double precision; ``component_id`` is the smallest ``vec_id``
    reachable over such links. Vectors that are null, empty, zero or hold null
    or non-finite components link with nothing. Equal vectors are compared once
    and link with one another. Other columns are ignored.
    """
    rows = vectors.select("vec_id", F.when(usable(F.col("embedding")), F.col("embedding").cast("array<double>")).alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"), F.first("vector").alias("vector")
    )
    distinct = materialize(distinct)
    lead = principal_axes(distinct, axes, sample)
    distance = math.sqrt(2 - 2 * cosine)
    cells = distinct.withColumn("cell", F.arrow_udf(_cells(lead, distance), "array<int>")("vector"))
    parts = max(1, distinct.count() // (16 * block))
    # A partition holds more blocks than this only beyond 16 million vectors.
    levels, most = math.ceil(math.log(parts, FAN)) + 3, FAN**3
    ordered = cells.repartitionByRange(parts, "cell", "key").sortWithinPartitions("cell", "key")
    packed = ordered.select("key", "copies", "vector", F.spark_partition_id().alias("part")).mapInArrow(
        _cut(lead, block, most),
        "block long, low_place array<double>, high_place array<double>, keys binary, copies binary, lengths binary, vectors binary",
    )
    blocks = materialize(packed)
    pairs = near_intervals(blocks, distance, levels)
    ends = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    units = ends.join(blocks.drop("low_place", "high_place"), "block").withColumn(
        "unit", F.struct(F.lit(0).alias("group"), F.col("a").alias("low"), F.col("b").alias("high"))
    )
    links = materialize(per_unit(units.drop("a", "b"), _compare(cosine), "key long, links long, linked_to long"))
    out = rows.select("vec_id", "key").join(linked_groups(distinct, links), "key", "left")
    component = F.coalesce("group_id", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component and number of links of every embedding."""
    return join_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
