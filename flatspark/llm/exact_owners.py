"""Finds texts that are equal in every byte and picks the document that stays for each.

Every task inserts the texts it reads into a compressed radix trie, so copies
meet before anything is shuffled. A node at which texts end stores how many did
and which document owns them. Subtrees that outgrow a task's memory are spilled
into the shuffle. There the texts are dealt out by their length and the hash of
their content, and the tries of all tasks are merged, full byte strings again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.sources.storage import stored


class Node:
    """A node of the trie; ``label`` are the bytes between its parent and itself."""

    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, Node] = {}
        self.value = None  # what is known of the string that ends here


def common_prefix(a: bytes, b: bytes, start: int) -> int:
    """Number of equal bytes at the start of ``a`` and from ``start`` of ``b``."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[start + low : start + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Byte strings, each stored once and sharing the beginnings that they have in common."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.size = 0  # bytes in all labels

    def node(self, data: bytes) -> Node:
        """The node at which ``data`` ends; made if need be."""
        at, node = 0, self.root
        while at < len(data):
            child = node.children.get(data[at])
            if child is None:
                child = node.children[data[at]] = Node(data[at:])
                self.size += len(data) - at
            elif not data.startswith(child.label, at):
                shared = common_prefix(child.label, data, at)
                upper = node.children[data[at]] = Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                child = upper
            at += len(child.label)
            node = child
        return node

    def spill(self, keep: int = 0) -> Iterator[tuple[bytes, object]]:
        """Take out whole subtrees, largest first, until ``keep`` bytes are left; gives their strings and values."""
        top, path = self.root, b""
        while keep and len(top.children) == 1 and top.value is None:
            (top,) = top.children.values()
            path += top.label
        sizes = {first: sum(len(n.label) for _, n in walk(child)) for first, child in top.children.items()}
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= keep and keep:
                return
            for text, node in walk(top.children.pop(first), path):
                if node.value is not None:
                    yield text, node.value
            self.size -= sizes[first]
        if top.value is not None:
            yield path, top.value
            top.value = None
        if top is not self.root:
            self.__init__()


def walk(node: Node, path: bytes = b"") -> Iterator[tuple[bytes, Node]]:
    """All nodes of a subtree with the strings that lead to them."""
    waiting = [(path, node)]
    while waiting:
        path, node = waiting.pop()
        path += node.label
        yield path, node
        waiting += [(path, child) for child in node.children.values()]


def _better(largest: bool) -> Callable:
    """Whether the first ``(id, row)`` owns a text rather than the second; one without an id only if all lack it."""

    def better(new: tuple, old: tuple) -> bool:
        if new[0] is None or old[0] is None:
            return (new[0] is not None, new[1]) > (old[0] is not None, old[1])
        return new > old if largest else new < old

    return better


class Owned:
    """The texts that end at one node: their owner and number, and what refers to them."""

    __slots__ = ("name", "digest", "owner", "copies")

    def __init__(self, name: object, digest: str, owner: tuple) -> None:
        self.name, self.digest, self.owner, self.copies = name, digest, owner, 0


def _gather(id_type: pa.DataType, largest: bool, memory: int) -> Callable:
    """A row per document that names its node, and a row per node (``copies`` isn't null) with the text."""
    better = _better(largest)
    names = ["row", "doc_id", "node", "text_sha256", "text", "copies"]
    types = [pa.int64(), id_type, pa.int64(), pa.string(), pa.binary(), pa.int64()]

    def table(columns: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def nodes(found: Iterator[tuple[bytes, Owned]]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for text, o in found:
            rows.append((o.owner[1], o.owner[0], o.name, o.digest, text, o.copies))
            size += len(text)
            if size > 1 << 24:
                yield table(list(zip(*rows)))
                rows, size = [], 0
        if rows:
            yield table(list(zip(*rows)))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, row = RadixTrie(), TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                data = (text.as_py() or b"").lower()  # of bytes: A to Z only
                row += 1
                node = trie.node(data)
                if node.value is None:
                    node.value = Owned(row, hashlib.sha256(data).hexdigest(), (doc_id, row))
                known = node.value
                known.copies += 1
                if better((doc_id, row), known.owner):
                    known.owner = (doc_id, row)
                out.append((row, doc_id, known.name, known.digest, None, None))
                if trie.size > memory:
                    yield from nodes(trie.spill(memory // 2))
            if out:
                yield table(list(zip(*out)))
        yield from nodes(trie.spill())

    return gather


def _merge(id_type: pa.DataType, largest: bool) -> Callable:
    """Owner and number of copies over all tasks for every node; equal contents stand together in the input."""
    better = _better(largest)
    names = ["node", "keep_id", "keep_row", "group_size"]
    types = [pa.int64(), id_type, pa.int64(), pa.int64()]

    def done(trie: RadixTrie) -> Iterator[tuple]:
        for _, o in trie.spill():
            for node in o.name:
                yield node, *o.owner, o.copies

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, content, rows = RadixTrie(), None, []
        for batch in batches:
            columns = [batch.column(c) for c in ("text", "text_sha256", "node", "doc_id", "row", "copies")]
            for text, *others in zip(*columns):
                digest, name, *owner, copies = [x.as_py() for x in others]
                if digest != content:
                    rows += done(trie)
                    trie, content = RadixTrie(), digest
                node = trie.node(text.as_py())
                if node.value is None:
                    node.value = Owned([], digest, tuple(owner))
                known = node.value
                known.name.append(name)
                known.copies += copies
                if better(tuple(owner), known.owner):
                    known.owner = tuple(owner)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        rows += done(trie)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return merge


def exact_groups(docs: DataFrame, largest: bool = True, memory: int = 1 << 27) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are identical after lower-casing A to Z. Of a group,
    the document with the largest (or smallest) id stays; of rows that repeat
    that id, one. Rows without an id stay only if the whole group lacks ids.
    Null texts are empty ones. ``text_sha256`` is the digest of the lower-cased
    text in UTF-8. Other columns are ignored.

    A task holds about ``memory`` bytes of text before it spills, and shuffles a
    text once however often it saw it.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    source = docs.select("doc_id", "text")
    id_type = source.schema["doc_id"].dataType
    of = id_type.simpleString()
    gathered = source.mapInArrow(
        _gather(to_arrow_type(id_type), largest, memory),
        f"row long, doc_id {of}, node long, text_sha256 string, text binary, copies long",
    )
    gathered = stored(gathered, "text-owners")
    nodes = gathered.where("copies IS NOT NULL")
    dealt = nodes.repartition(F.length("text"), "text_sha256").sortWithinPartitions("text_sha256")
    owners = dealt.mapInArrow(_merge(to_arrow_type(id_type), largest), f"node long, keep_id {of}, keep_row long, group_size long")
    rows = gathered.where("copies IS NULL").select("row", "doc_id", "node", "text_sha256").join(owners, "node")
    return rows.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it stays."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
