"""Joins documents whose sets of five-word runs are at least 80 % alike.

Each text gets one signature of MinHash values per tree of a forest. A tree is
the texts sorted by signature, so those that share a prefix stand together.
The length of the prefix that counts as a match is shortened until a pair of
the wanted similarity meets in at least one tree with the target recall. Texts
that meet, directly or through others, are candidates of one another; within
such a group every pair is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.llm.blocks import block_pairs, joined_labels, per_unit
from flatspark.llm.components import connected_components, linked_groups
from flatspark.llm.hashing import U64, mix, shingles, signed, word_hashes
from flatspark.sources.storage import materialize


def prefix_length(similarity: float, trees: int, recall: float, deepest: int = 12) -> int:
    """Longest prefix at which a pair of this similarity meets in some tree with the target recall."""
    for depth in range(deepest, 1, -1):
        if 1 - (1 - similarity**depth) ** trees >= recall:
            return depth
    return 1


def _key(words: np.ndarray) -> int | None:
    """Hash of the sequence of words; None without words."""
    if not len(words):
        return None
    place = mix(np.arange(1, len(words) + 1, dtype=U64))
    return int(signed(mix((words * place).sum(dtype=U64, keepdims=True)))[0])


def _sign(width: int, trees: int, depth: int) -> Callable:
    """Rows ``doc_id, key, n_runs, nodes``; the key is a hash of the word sequence, null without words."""
    factors = np.random.default_rng(11).integers(1, 2**62, trees * depth, dtype=np.int64).astype(U64) * U64(2) + U64(1)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, nodes = [], [], []
            for text in batch.column("text").to_pylist():
                words = word_hashes(text or "")
                if not len(words):
                    keys.append(None), sizes.append(0), nodes.append(None)
                    continue
                runs = shingles(words, width)
                least = np.full(trees * depth, U64(2**64 - 1))
                for i in range(0, len(runs), 4096):
                    least = np.minimum(least, (runs[i : i + 4096, None] * factors).min(axis=0))
                node = np.arange(trees, dtype=U64)
                for level in least.reshape(depth, trees):
                    node = mix(node * U64(31) + level)
                keys.append(_key(words))
                sizes.append(len(runs)), nodes.append(signed(node))
            columns = [batch.column("doc_id"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())]
            nodes = pa.array(nodes, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*columns, nodes], ["doc_id", "key", "n_runs", "nodes"])

    return signatures


def _runs(width: int) -> Callable:
    def runs(texts: pa.Array) -> pa.Array:
        words = [word_hashes(t.as_py() or "") for t in texts]
        rows = [{"found": _key(w), "runs": signed(shingles(w, width))} for w in words]
        return pa.array(rows, pa.struct([("found", pa.int64()), ("runs", pa.list_(pa.int64()))]))

    return runs


def _verify(similarity: float) -> Callable:
    """Links between the texts of a unit: how many copies each one links to, and one link that keeps them connected."""

    def verify(unit: pa.Table) -> pa.Table | None:
        # A repeated row brings its text again.
        unit = unit.take(np.unique(unit["key"].to_numpy(), return_index=True)[1])
        keys, copies = unit["key"].to_numpy(), unit["copies"].to_numpy()
        side = unit["side"].to_numpy(zero_copy_only=False)
        n = len(keys)
        if n < 2:
            return None
        runs = unit["runs"].combine_chunks()
        sizes = np.diff(runs.offsets.to_numpy())
        of = np.repeat(np.arange(n), sizes)
        _, column, times = np.unique(runs.values.to_numpy()[runs.offsets[0].as_py() :][: sizes.sum()], return_inverse=True, return_counts=True)
        shared = times[column] > 1
        of, column = of[shared], column[shared]
        if not len(of):
            return None
        # Columns are taken in order, some thousand at a time, as a 0-1 matrix; its square counts common runs.
        order = np.argsort(column, kind="stable")
        of, column = of[order], column[order]
        starts = np.flatnonzero(np.concatenate(([True], column[1:] != column[:-1])))
        column = np.cumsum(np.concatenate(([0], (column[1:] != column[:-1]).astype(int))))
        within = unit["unit"].combine_chunks().field("low")[0] == unit["unit"].combine_chunks().field("high")[0]
        left = np.arange(n) if within else np.flatnonzero(~side)
        right = left if within else np.flatnonzero(side)
        common = np.zeros((len(left), len(right)), np.float32)
        step = 4096
        for first in range(0, len(starts), step):
            a = starts[first]
            b = starts[first + step] if first + step < len(starts) else len(of)
            matrix = np.zeros((n, min(step, len(starts) - first)), np.float32)
            matrix[of[a:b], column[a:b] - first] = 1
            common += matrix[left] @ matrix[right].T
        alike = common >= similarity * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-6
        if within:
            np.fill_diagonal(alike, False)
        rows, columns = np.nonzero(alike)
        if not len(rows):
            return None
        rows, columns = left[rows], right[columns]
        links = np.bincount(rows, copies[columns], n)
        if not within:
            links += np.bincount(columns, copies[rows], n)
        label = joined_labels(rows, columns, n)
        linked = np.flatnonzero(links)
        return pa.table({
            "key": keys[linked], "links": links[linked].astype(np.int64), "linked_to": keys[label[linked]],
        })

    return verify


def join_similar(
    docs: DataFrame, similarity: float = 0.8, width: int = 5, trees: int = 14, recall: float = 0.999, block: int = 1024
) -> DataFrame:
    """One row per document: ``doc_id, n_links, group_id, kept``.

    ``n_links`` counts the other documents that share at least ``similarity``
    of their runs of ``width`` words (Jaccard, in lower case); ``group_id`` is
    the smallest ``doc_id`` reachable over such links and ``kept`` is true
    where that is the document's own. A text of fewer words is one run. Null
    and empty texts link with nothing. Rows that repeat an id each keep a row
    and link with one another if alike. Other columns are ignored.

    Copies are handled as one text with a weight, so they are never compared.
    """
    depth = prefix_length(similarity, trees, recall)
    source = docs.select("doc_id", "text")
    id_type = source.schema["doc_id"].dataType.simpleString()
    signed_rows = f"doc_id {id_type}, key long, n_runs long, nodes array<long>"
    signatures = materialize(source.mapInArrow(_sign(width, trees, depth), signed_rows))
    some = signatures.where("key IS NOT NULL").groupBy("key")
    texts = materialize(some.agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"), F.first("n_runs").alias("n_runs"), F.first("nodes").alias("nodes")
    ))
    nodes = texts.select("key", F.explode("nodes").alias("node"))
    met = nodes.groupBy("node").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    meeting = nodes.join(met, "node").where("key != first").select("key", "first")
    groups = connected_components(meeting, "key", "first").withColumnsRenamed({"node": "key", "component": "candidates"})
    sizes = groups.join(texts.select("key", "n_runs"), "key").groupBy("candidates")
    sizes = sizes.agg(F.ceil(F.greatest(F.count(F.lit(1)) / block, F.sum("n_runs") / (block * 1024))).alias("blocks"))
    members = groups.join(sizes, "candidates").join(texts.select("key", "copies", "first_id"), "key")
    # The sets are made again for candidates alone, from one document of each text.
    runs = F.arrow_udf(_runs(width), "found long, runs array<long>")
    first = source.join(members, F.col("doc_id").eqNullSafe(F.col("first_id"))).withColumn("set", runs("text"))
    sets = first.where("set.found = key").select("key", "candidates", "blocks", "copies", "set.runs")
    spread = F.pmod(F.xxhash64("key"), F.col("blocks"))
    units = block_pairs(sets, "candidates", spread, F.col("blocks"))
    links = materialize(per_unit(units, _verify(similarity), "key long, links long, linked_to long"))
    out = signatures.select("doc_id", "key").join(linked_groups(texts, links), "key", "left")
    group_id = F.coalesce("group_id", "doc_id")
    return out.select("doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), group_id.alias("group_id"), group_id.eqNullSafe(F.col("doc_id")).alias("kept"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    return join_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
