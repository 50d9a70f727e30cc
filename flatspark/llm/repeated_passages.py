"""Removes passages of at least 400 bytes that occur elsewhere in a corpus.

Texts are parsed into phrases as in prefix-free parsing. A trigger is the run
of bytes whose rolling hash is the smallest within 400 bytes, so what triggers
is decided by the bytes alone and every passage of 400 bytes holds its trigger.
A phrase spans all passages with the same trigger; phrases overlap, and the
distinct ones are the dictionary.

A phrase that occurs twice is repeated as a whole. Another one can only share
passages with phrases of the same trigger, so only those dictionary entries are
sorted against each other by their 400-byte suffixes. Copies, however many,
are one dictionary entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatspark.llm.hashing import U64, Spans, signed
from flatspark.sources.storage import stored

PIECE = 1 << 20  # long texts are hashed in pieces of so many passages
_PLACE = U64(2**24 - 1)


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours: one running up to a block's end and one from its start cover them."""
    n = len(values) - width + 1
    whole = np.full(-(-len(values) // width) * width, U64(2**64 - 1))
    whole[: len(values)] = values
    rows = whole.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def parse(data: np.ndarray, length: int, trigger: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(trigger hash, phrase hash, first, last)`` of each phrase, by the passages' starting bytes."""
    for start in range(0, len(data) - length + 1, PIECE):
        spans = Spans(data[start : start + PIECE + length - 1])
        hashes = spans.of_length(trigger)
        place = np.arange(len(hashes), dtype=U64)
        least = _least_of_each((hashes & ~_PLACE) | place, length - trigger + 1) & _PLACE
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        last = np.concatenate((first[1:], [len(least)])) - 1
        yield hashes[least[first].astype(np.int64)], spans.of(first, last + length), first + start, last + start


def _parser(length: int, trigger: int) -> Callable:
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("_key"), batch.column("text")):
                for anchor, phrase, first, last in parse(np.frombuffer(_encoded(text), np.uint8), length, trigger):
                    columns = [np.full(len(first), key.as_py()), signed(anchor), signed(phrase), first, last]
                    waiting.append(columns)
            if waiting:
                arrays = [pa.array(np.concatenate(c)) for c in zip(*waiting)]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "anchor", "phrase", "first", "last"])
                waiting.clear()

    waiting: list[list[np.ndarray]] = []
    return phrases


def _encoded(text: pa.StringScalar) -> bytes:
    return (text.as_py() or "").encode("utf-8", "replace")


def _pack(texts: pa.Array) -> pa.Array:
    """Texts as compressed bytes: they are shuffled, and Spark's own compression is weaker."""
    packer = zstandard.ZstdCompressor(level=3)
    return pa.array([packer.compress(_encoded(t)) for t in texts], pa.binary())


def _unpack(data: pa.BinaryScalar) -> bytes:
    return zstandard.decompress(data.as_py())


def _passages(length: int) -> Callable:
    """Hash of every passage of the phrases asked for."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = np.frombuffer(_unpack(batch.column("_text")[row]), np.uint8)
                asked = batch.column("asked")[row].values
                anchors, first, last, single = (asked.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                out: list[list[np.ndarray]] = []
                for anchor, a, b, one in zip(anchors, first, last, single):
                    hashes = Spans(data[a : b + length]).of_length(length)
                    n = len(hashes)
                    out.append([np.full(n, batch.column("_key")[row].as_py()), np.full(n, anchor), signed(hashes), np.arange(a, b + 1), np.full(n, one)])
                arrays = [pa.array(np.concatenate(c)) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "anchor", "passage", "start", "single"])

    return passages


def repeated_starts(docs: DataFrame, packed: DataFrame, length: int, trigger: int) -> DataFrame:
    """Ranges ``_key, first, last`` of the bytes at which a repeated passage starts.

    ``docs`` has ``_key, text``, and ``packed`` the same rows with the text as ``_text``.
    """
    phrases = docs.mapInArrow(_parser(length, trigger), "key long, anchor long, phrase long, first long, last long")
    entries = phrases.groupBy("anchor", "phrase").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "last")).alias("at")
    )
    shared = entries.groupBy("anchor").agg(F.count(F.lit(1)).alias("entries")).where("entries > 1")
    # Only phrases whose trigger occurs twice are kept; the phrases of the texts are cheaper to parse again than to store.
    dictionary = stored(entries.join(shared, "anchor", "left").where("n > 1 OR entries > 1"), "phrase-dictionary")
    whole = phrases.join(dictionary.where("n > 1").select("anchor", "phrase"), ["anchor", "phrase"])
    compared = dictionary.where("entries > 1").select("at.*", "anchor", (F.col("n") == 1).alias("single"))
    asked = compared.groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.struct("anchor", "first", "last", "single")).alias("asked"))
    found = packed.join(asked, "_key").mapInArrow(
        _passages(length), "key long, anchor long, passage long, start long, single boolean"
    )
    # Copies are one entry by now, so a passage has as many rows here as it has different surroundings.
    often = F.count(F.lit(1)).over(Window.partitionBy("anchor", "passage")) > 1
    part = found.withColumn("often", often).where("often AND single")
    return whole.select(F.col("key").alias("_key"), "first", "last").union(part.select("key", "start", "start"))


def _removed(data: bytes, starts: list[dict] | None, length: int) -> tuple[bytes, list[tuple[int, int]]]:
    """The bytes that stay, and the spans that go."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in starts or ()):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + length))
        else:
            spans.append((first, last + length))
    edges = [0, *(e for span in spans for e in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def _remover(length: int) -> Callable:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct([("text", pa.string()), ("kept", pa.binary()), ("removed", pa.list_(span))])

    def remove(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for data, own in zip(map(_unpack, texts), starts):
            kept, removed = _removed(data, own.as_py(), length)
            rows.append({"text": data, "kept": kept, "removed": [{"start": a, "end": b} for a, b in removed]})
        return pa.array(rows, kind)

    return remove


def remove_repeated(docs: DataFrame, length: int = 400, trigger: int = 150) -> DataFrame:
    """Add ``kept``, the remaining UTF-8 bytes, and ``removed``, the byte spans taken out, to every document.

    Every byte goes that lies in a passage of ``length`` bytes that also starts
    anywhere else, in the same text included. Passages are judged on the input,
    so all copies go. Null texts are empty; rows that repeat are copies of each
    other. A passage may be cut within a character, so what is kept is binary.
    Existing columns with the added names are replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "kept", "removed")]
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    packed = keyed.select(*others, "_key", F.arrow_udf(_pack, "binary")("text").alias("_text"), F.col("text").isNull().alias("_null"))
    starts = repeated_starts(keyed.select("_key", "text"), packed, length, trigger)
    starts = starts.groupBy("_key").agg(F.collect_set(F.struct("first", "last")).alias("_starts"))
    remove = F.arrow_udf(_remover(length), "text string, kept binary, removed array<struct<start:long,end:long>>")
    out = packed.join(starts, "_key", "left").withColumn("_out", remove("_text", "_starts"))
    text = F.when(~F.col("_null"), F.col("_out.text")).alias("text")
    return out.select(*[text if c == "text" else c for c in docs.columns if c in ("text", *others)], "_out.kept", "_out.removed")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and spans removed from each document, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    lengths = F.transform("removed", lambda s: s["end"] - s["start"])
    return remove_repeated(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
