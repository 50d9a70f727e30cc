"""One whole text file per group of lines, instead of a folder of parts."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatspark.sources.storage import can_concat, concat, list_dir, mounted_path, path_exists, remove_own, replace_file
from flatspark.sources.text_files import write_lines


def _write_at(rows: DataFrame, folder: str, key: str) -> None:
    """Write each ``line`` at byte ``at`` of ``<folder>/<key>=<value>/part-0``, from all tasks at once.

    A repeated task writes the same bytes again.
    """
    unnamed = "__HIVE_DEFAULT_PARTITION__"  # as folders of a partitioned table are called

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ExitStack() as opened:
            files = {}
            for batch in batches:
                for name, at, line in zip(*[column.to_pylist() for column in batch.columns]):
                    if name not in files:
                        part = f"{folder}/{key}={quote(name or unnamed, safe='')}/part-0"
                        os.makedirs(os.path.dirname(part), exist_ok=True)
                        files[name] = [opened.enter_context(open(os.open(part, os.O_WRONLY | os.O_CREAT, 0o644), "wb")), 0]
                    file, end = files[name]
                    if at != end:
                        file.seek(at)
                    files[name][1] = at + file.write(line)
        yield from ()

    rows.select(key, "at", "line").mapInArrow(write, "written boolean").write.format("noop").mode("overwrite").save()


def write_single_files(
    lines: DataFrame, out: str, key: str, position: str, value: str, header: str, line_sep: str = "\r\n", suffix: str = ".csv"
) -> None:
    """Write ``<out>/<key><suffix>`` in UTF-8 for each value of ``key``: the header, then its lines in order.

    ``position`` is the byte at which a line starts in its file. On a mounted
    disk every task writes its lines at their places. Elsewhere many tasks write
    ordered parts of a file, which the file system then joins without copying
    them; where it can't do so either, one task writes each file. A file appears
    under its name when it is complete, and replaces an earlier one.
    """
    spark, parts = lines.sparkSession, f"{out}/_parts-{uuid.uuid4().hex}"
    heads = lines.select(key).distinct().select(key, F.lit(0).cast("long").alias(position), F.lit(header).alias(value))
    rows = lines.select(key, position, value).unionByName(heads)
    mounted = mounted_path(spark, parts)
    in_place = bool(mounted) and not can_concat(spark, out)
    if in_place:
        _write_at(rows.select(key, F.col(position).alias("at"), F.concat(value, F.lit(line_sep)).cast("binary").alias("line")), mounted, key)
    elif can_concat(spark, out):
        write_lines(rows, parts, order_by=[position], value=value, partition_by=[key], line_sep=line_sep)
    else:
        ordered = rows.repartition(key).sortWithinPartitions(key, position)
        ordered.select(key, F.col(value).alias("value")).write.partitionBy(key).option("lineSep", line_sep).text(parts)
    for folder in list_dir(spark, parts):
        if not folder.startswith(f"{key}="):
            continue
        first, *rest = [f"{parts}/{folder}/{name}" for name in sorted(list_dir(spark, f"{parts}/{folder}")) if name.startswith("part-")]
        name = f"{unquote(folder[len(key) + 1 :])}{suffix}"
        if rest:
            concat(spark, first, rest)
        if in_place and path_exists(spark, f"{out}/.{name}.crc"):
            # An earlier file's checksums would condemn this one. An empty list of them takes their place.
            open(f"{mounted}/{folder}/.part-0.crc", "wb").close()
        replace_file(spark, first, f"{out}/{name}")
    remove_own(spark, parts)
