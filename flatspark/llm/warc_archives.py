"""Writes web pages as WARC archives, normalises archives to one gzip member per record, and reads them.

An archive that was compressed as one stream can only be read from its start.
The normaliser inflates such a file once, compresses every record as its own
member and writes an index of their offsets, so that a reader can fetch one
record. Spark's text source reads and writes the bytes, in whatever store it
reaches: records consist of lines, and a gzip member ends in a zero byte unless
its record has 16 MB or more; then an empty member follows, which does.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.sources.storage import list_dir, materialize, rename, run_dir

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 SHA-1: every five hexadecimal digits are four of base 32."""
    hexadecimal = F.sha1(F.encode(payload, "UTF-8"))
    fives = [F.lpad(F.conv(F.substring(hexadecimal, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*fives), *_DIGITS)


def _record(kind: str, block: Column, *more: Column) -> Column:
    """A WARC record without its last line feed, which the text writer adds."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    return F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\n"),
        line("WARC-Record-ID", _urn(F.col("page_id"))),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        *more,
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
        F.lit("\r\n\r"),
    )


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Write ``page_id, url, html`` to ``path``, each file one gzip stream.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id holds the payload and the others are revisits of it. Null html
    is an empty payload, a null url an empty one. Rows without an id are left
    out, as nothing could refer to them. Rows that repeat an id are written
    again with it; they never revisit themselves.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    rows = pages.where("page_id IS NOT NULL").select("page_id", "url", html.alias("html"), F.lit(date).alias("date"))
    rows = rows.withColumn("digest", sha1_base32(F.col("html")))
    large = rows.where(F.octet_length("html") >= least_bytes)
    copied = large.groupBy("digest").agg(F.max("page_id").alias("held_by"), F.min("page_id").alias("least"))
    copied = copied.where("held_by != least").select("digest", "held_by")
    revisits = f"{run_dir(spark, 'warc-revisits')}"
    # An id may repeat with another payload, which isn't a revisit then.
    large.select("page_id", "digest").join(copied, "digest").where("page_id != held_by").select(
        "page_id", "digest", "held_by"
    ).distinct().write.parquet(revisits)
    # Read back, its size is known: Spark sends a small table to all tasks and the pages aren't shuffled.
    rows = rows.join(spark.read.parquet(revisits), ["page_id", "digest"], "left")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    refers = F.concat(F.lit(f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: "), _urn(F.col("held_by")), F.lit("\r\n"))
    record = F.when(F.col("held_by").isNull(), _record("response", F.concat(http, "html"))).otherwise(_record("revisit", http, refers))
    rows.select(record).write.text(path, compression="gzip", lineSep="\n")
    _name_archives(spark, path)


def _name_archives(spark: SparkSession, path: str) -> None:
    """Give Spark's part files names by which readers know what they hold."""
    for name in list_dir(spark, path):
        if part := re.match(r"part-(\d+)", name):
            rename(spark, f"{path}/{name}", f"{path}/archive-{part[1]}.warc.gz")


def records(spark: SparkSession, path: str) -> DataFrame:
    """Lines of archives as bytes; a gzip file is one partition's, in order."""
    lines = spark.read.text(f"{path}/*.gz", lineSep="\n")
    return lines.select(F.col("value").cast("binary").alias("line"))


def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, whole record)`` of each WARC record in a stream of lines."""
    head, held, size, end = [], [], 0, None
    for batch in batches:
        for line in batch.column("line"):
            line = line.as_py() + b"\n"
            held.append(line)
            size += len(line)
            if end is None:
                if line not in (b"\r\n", b"\n"):
                    head.append(line)
                elif head:
                    fields = (h.decode("utf-8", "replace").partition(":") for h in head[1:])
                    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
                    end = size + int(headers["content-length"]) + 4
                else:
                    held, size = [], 0  # blank lines between records
            if end is not None and size >= end:
                yield headers, b"".join(held)
                head, held, size, end = [], [], 0, None
    if held:
        raise ValueError("an archive ends within a record")


def member(record: bytes) -> bytes:
    """The record as a gzip member; the result always ends in a zero byte."""
    data = gzip.compress(record, 6, mtime=0)
    return data if data[-1] == 0 else data + gzip.compress(b"", mtime=0)


_MEMBER = pa.schema([
    ("part", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string()),
    ("type", pa.string()), ("uri", pa.string()), ("member", pa.binary()),
])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, offset, rows, size = TaskContext.get().partitionId(), 0, [], 0
    flushed = lambda: pa.RecordBatch.from_pylist([dict(zip(_MEMBER.names, r)) for r in rows], _MEMBER)
    for headers, record in split_records(batches):
        data = member(record)
        fields = [headers.get(name) for name in ("warc-record-id", "warc-type", "warc-target-uri")]
        rows.append((part, offset, len(data), *fields, data))
        offset += len(data)
        size += len(data)
        if size > 4_000_000:
            yield flushed()
            rows, size = [], 0
    if rows:
        yield flushed()


def normalise_archives(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Rewrite the gzip archives in ``source`` with a member per record, and return their index.

    Archives go to ``path`` and the index to ``path/index`` as JSON lines:
    ``file, offset, length, record_id, type, uri``. ``length`` bytes from
    ``offset`` inflate to one record. A file that ends within a record fails.
    """
    kind = "part long, offset long, length long, record_id string, type string, uri string, member binary"
    members = materialize(records(spark, source).mapInArrow(_members, kind))
    shorter = F.expr("substring(member, 1, octet_length(member) - 1)").cast("string")
    members.select(shorter).write.text(path, lineSep="\0")
    _name_archives(spark, path)
    file = F.format_string("archive-%05d.warc.gz", "part").alias("file")
    members.select(file, "offset", "length", "record_id", "type", "uri").write.json(f"{path}/index")
    return spark.read.schema("file string, offset long, length long, record_id string, type string, uri string").json(f"{path}/index")


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    number = lambda urn: int(urn.rpartition(":")[2].rstrip(">")) if urn else None
    for headers, record in split_records(batches):
        http, _, payload = record[record.index(b"\r\n\r\n") + 4 : -4].partition(b"\r\n\r\n")
        told = re.search(rb"(?i)content-length: *(\d+)", http)
        rows.append({
            "page_id": number(headers["warc-record-id"]),
            "payload_bytes": int(told[1]) if told and headers["warc-type"] == "revisit" else len(payload),
            "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
            "record_type": headers["warc-type"],
            "refers_to": number(headers.get("warc-refers-to")),
            "payload": payload,
        })
        if len(rows) == 500:
            yield pa.RecordBatch.from_pylist(rows, _PAGE)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _PAGE)


_PAGE = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages in archives of this module, a row per record; revisits have the size of the payload they refer to."""
    kind = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return records(spark, path).mapInArrow(_pages, kind)


def archived_pages(spark: SparkSession, data_dir: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages, normalise the archives and read them back."""
    folder = run_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), f"{folder}/streams", date)
    normalise_archives(spark, f"{folder}/streams", f"{folder}/archives")
    return read_archives(spark, f"{folder}/archives").drop("payload")
