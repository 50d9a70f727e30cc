"""Merges conversations that begin alike into one tree of turns.

Every sequence of first turns is a node. Conversations are first grouped by
blocks of several turns, each known by a digest of all turns up to its end.
Where all that reach a block also leave it together, its inner nodes have the
same members, and one conversation stands for all. Only blocks in which
siblings diverge are refined turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatspark.llm.mixing import word_count
from flatspark.operators.ordering import prior_in_group
from flatspark.sources.storage import stored

NODE = ["depth", "path"]


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, role, text`` with turns counted from 1 in order of ``turn``, null first.

    Equal turn numbers stand in order of role and text. Null roles and texts
    are empty. Rows without a ``conv_id`` are left out.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], F.lit(1).alias("one")
    )
    placed = prior_in_group(rows, ["conv_id"], ["turn", "role", "text"], "one", kind="sum", name="earlier")
    return placed.select("conv_id", (F.coalesce("earlier", F.lit(0)) + 1).alias("depth"), "role", "text")


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, path, own, words``: a row per turn, and one of depth 0 per conversation.

    ``path`` is a digest of all turns so far: the sum of 89-bit hashes of each
    turn and its place. A turn's own hash taken from it gives the path before.
    """
    hashed = lambda seed, bits: F.xxhash64(F.lit(seed), "depth", "role", "text").bitwiseAND(F.lit((1 << bits) - 1))
    own = hashed(1, 26).cast("decimal(8,0)") * F.lit(Decimal(1 << 63)) + hashed(2, 63)
    rows = number_turns(turns).select("conv_id", "depth", own.cast("decimal(38,0)").alias("own"), word_count(F.col("text")).alias("words"))
    rows = prior_in_group(rows, ["conv_id"], ["depth"], "own", kind="sum", name="before")
    zero = F.lit(Decimal(0)).cast("decimal(38,0)")
    rows = rows.select("conv_id", "depth", (F.coalesce("before", zero) + F.col("own")).cast("decimal(38,0)").alias("path"), "own", "words")
    ids = conversations.select("conv_id").union(turns.select("conv_id")).where("conv_id IS NOT NULL").distinct()
    start = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), zero.alias("path"), zero.alias("own"), F.lit(0).cast("long").alias("words"))
    return stored(start.union(rows), "conversation-steps")


def _nodes(steps: DataFrame, block: int) -> DataFrame:
    """``depth, path, own, words, conv_id, n_convs`` of every node; ``conv_id`` is the smallest member."""
    steps = steps.withColumn("block", F.ceil(F.col("depth") / block))
    ends = steps.groupBy("conv_id", "block").agg(F.max(F.struct("depth", "path")).alias("end"), F.sum("own").alias("own"))
    ends = ends.withColumn("start", (F.col("end.path") - F.col("own")).cast("decimal(38,0)"))
    blocks = ends.groupBy("block", "start", "end").agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("members"))
    # A conversation that ends at the start of a block is a member there, but has no turn in it.
    diverging = blocks.groupBy("block", "start").agg((F.count(F.lit(1)) > 1).alias("diverging"))
    blocks = blocks.join(diverging, ["block", "start"])
    placed = ends.select("conv_id", "block", "start", "end").join(blocks, ["block", "start", "end"])
    steps = steps.join(placed.select("conv_id", "block", "first", "members", "diverging"), ["conv_id", "block"])
    together = steps.where("NOT diverging AND conv_id = first").select(*NODE, "own", "words", "conv_id", F.col("members").alias("n_convs"))
    apart = steps.where("diverging").groupBy(*NODE).agg(
        F.first("own").alias("own"), F.first("words").alias("words"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")
    )
    return stored(together.union(apart), "conversation-nodes")


def _id_lists(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The ids of each node, comma-joined in pieces, from rows in order of node and id."""
    node, ids, size = None, [], 0

    def piece() -> pa.RecordBatch:
        columns = [pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.decimal128(38, 0)), pa.array([ids[0]], pa.int64()), pa.array([",".join(map(str, ids))])]
        return pa.RecordBatch.from_arrays(columns, [*NODE, "first", "ids"])

    for batch in batches:
        for depth, path, conv_id in zip(*[batch.column(c).to_pylist() for c in (*NODE, "conv_id")]):
            if ids and (node != (depth, path) or len(ids) >= most):
                yield piece()
                ids = []
            node = depth, path
            ids.append(conv_id)
    if ids:
        yield piece()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each node, which stand in order."""
    node, digest, rows = None, None, []

    def table() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.decimal128(38, 0), pa.string()))]
        return pa.RecordBatch.from_arrays(columns, [*NODE, "ends_sha256"])

    for batch in batches:
        for depth, path, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
            if node == (depth, path):
                digest.update(b",")
            else:
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = (depth, path), hashlib.sha256()
            digest.update(ids.encode())
        if rows:
            yield table()
            rows = []
    if node:
        rows.append((*node, digest.hexdigest()))
        yield table()


def _ends(steps: DataFrame) -> DataFrame:
    """``depth, path, ends_sha256`` of the nodes at which conversations end.

    Ids are dealt out in ranges, so the members of one node may be joined by
    many tasks; the last step reads only their pieces.
    """
    last = steps.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("end.*", "conv_id")
    ordered = last.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    pieces = ordered.mapInArrow(_id_lists, "depth long, path decimal(38,0), first long, ids string")
    pieces = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first")
    return pieces.mapInArrow(_digests, "depth long, path decimal(38,0), ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> DataFrame:
    """One row per node: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role``, ``text``;
    ``conversations`` may name more ids in ``conv_id``, whose conversations have
    no turns. Turns are ordered as by :func:`number_turns`. A node is a distinct
    sequence of first turns; the one of depth 0 has none. ``conv_id`` is the
    smallest member, and with ``depth`` it names the node. ``saved_tokens``
    counts the words of the subtree's turns as often as members repeat them.
    ``ends_sha256`` digests the ids, in order and comma-joined, of members that
    have no further turn. Without conversations the result is empty. Other
    columns are ignored.
    """
    steps = _steps(turns, turns if conversations is None else conversations)
    nodes = _nodes(steps, block)
    up = nodes.withColumns({"depth": F.col("depth") - 1, "path": (F.col("path") - F.col("own")).cast("decimal(38,0)")})
    children = up.where("depth >= 0").groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"])
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    # A childless node is told by its smallest member. Of those below it, a node belongs to the smallest, so what
    # belongs to a conversation is the last part of it, and every node is summed once.
    leaves = nodes.where("n_children = 0").select("conv_id")
    told = stored(steps.select("conv_id", *NODE).join(leaves, "conv_id"), "leaf-conversations")
    below = told.groupBy(*NODE).agg(F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_leaves"))
    nodes = stored(nodes.join(below, NODE), "conversation-tree")
    own = nodes.groupBy("owner").agg(F.min("depth").alias("from"), F.sum("saved").alias("saved"))
    passing = told.join(own.withColumnRenamed("owner", "conv_id"), "conv_id").where("depth < from")
    passing = passing.groupBy(*NODE).agg(F.sum("saved").alias("of_others"))
    owned = prior_in_group(nodes.select(*NODE, "owner", "saved", (-F.col("depth")).alias("up")), ["owner"], ["up"], "saved", kind="sum", name="deeper")
    owned = owned.select(*NODE, F.coalesce("deeper", F.lit(0)).alias("deeper"))
    out = nodes.join(passing, NODE, "left").join(owned, NODE).join(_ends(steps), NODE, "left").withColumns({
        "above": F.col("depth") - 1, "path_above": (F.col("path") - F.col("own")).cast("decimal(38,0)")
    })
    parents = nodes.select(F.col("depth").alias("above"), F.col("path").alias("path_above"), F.col("conv_id").alias("parent_conv_id"))
    return out.join(parents, ["above", "path_above"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("saved") + F.col("deeper") + F.coalesce("of_others", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
