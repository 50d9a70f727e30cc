"""CSV files whose quoted values hold line breaks, read in many splits at once.

Whether a line starts inside a quoted value depends on everything before it.
A first pass therefore finds, for each split, in which state it would end if it
started outside a quoted value, and if it started inside one. These few rows
are chained along each file, which gives every split its true start. The second
pass then puts records together within the splits, and only records that cross
a border between splits are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatspark.sources.storage import stored

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# Whole fields and, after them, a quoted one that the line doesn't close.
_LEFT_OPEN = re.compile(rf'(?:(?:{_QUOTED}"[^,]*+|(?!")[^,]*+),)*+{_QUOTED}\Z')
_CLOSING = re.compile(r'[^"]*+(?:""[^"]*+)*+"[^,]*+,?')


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted value is open after ``line``, which starts ``inside`` one or not."""
    if '"' not in line:
        return inside
    at = 0
    if inside:
        closing = _CLOSING.match(line)
        if not closing:
            return True
        at = closing.end()
        if line[at - 1] != ",":
            return False
    return bool(_LEFT_OPEN.match(line, at))


def _lines_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[str]]]:
    """Lines in order, in runs of one split: ``((file_path, block_start), lines)``."""
    for batch in batches:
        names = batch.column("file_path").dictionary_encode()
        keys = list(zip(names.indices.to_pylist(), batch.column("block_start").to_pylist()))
        lines, first = batch.column("value").to_pylist(), 0
        for at in range(1, len(keys) + 1):
            if at == len(keys) or keys[at] != keys[first]:
                yield (names.dictionary[keys[first][0]].as_py(), keys[first][1]), lines[first:at]
                first = at


def _split_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per split: whether it ends inside a quoted value, by how it starts."""
    split, states, rows = None, (False, True), []
    for key, lines in _lines_by_split(batches):
        if key != split:
            rows += [(*split, *states)] if split else []
            split, states = key, (False, True)
        for line in lines:
            after = {state: ends_inside(line, state) for state in set(states)}
            states = tuple(after[state] for state in states)
    rows += [(*split, *states)] if split else []
    if rows:
        types = (pa.string(), pa.int64(), pa.bool_(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["file_path", "block_start", "from_outside", "from_inside"])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``file_path, block_start, place, record, continues, open`` of records and pieces of them.

    ``continues`` marks a piece that belongs to a record begun in an earlier
    split, ``open`` one that goes on in the next.
    """
    names = ["file_path", "block_start", "place", "record", "continues", "open"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
    split, inside, held, place, continues, out = None, False, [], 0, False, []

    def add(still_open: bool) -> None:
        nonlocal held, place, continues
        out.append((*split, place, "\n".join(held), continues, still_open))
        held, place, continues = [], place + 1, False

    for batch in batches:
        starts = dict(zip(zip(batch.column("file_path").to_pylist(), batch.column("block_start").to_pylist()), batch.column("inside").to_pylist()))
        for key, lines in _lines_by_split([batch]):
            if key != split:
                if held:
                    add(True)
                split, place, inside = key, 0, starts[key]
                continues = inside
            for line in lines:
                inside = ends_inside(line, inside)
                held.append(line)
                if not inside:
                    add(False)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
            out = []
    if held:
        add(True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _chained(states: DataFrame) -> DataFrame:
    """``file_path, block_start, inside, left_open``: the true state at the start and at the end of each split.

    A split whose end doesn't depend on its start settles the state; between
    such splits, others keep it or turn it round.
    """
    along = Window.partitionBy("file_path").orderBy("block_start")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    states = states.withColumn("turned", F.sum((F.col("from_outside") & ~F.col("from_inside")).cast("int")).over(along))
    settled = F.when(F.col("from_outside") == F.col("from_inside"), F.struct(F.col("from_outside").cast("int").alias("state"), "turned"))
    last = F.last(settled, ignorenulls=True).over(before)
    turns = F.coalesce(F.lag("turned").over(along), F.lit(0)) - F.coalesce(last["turned"], F.lit(0))
    states = states.withColumn("inside", (F.coalesce(last["state"], F.lit(0)) + turns) % 2 == 1)
    end = F.when(F.col("inside"), F.col("from_inside")).otherwise(F.col("from_outside"))
    return states.select("file_path", "block_start", "inside", end.alias("left_open"))


def read_csv_records(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The records of CSV files as text: ``file_path, block_start, place, record``.

    ``block_start`` and ``place`` order the records of a file; its first one has
    0 in both. LF or CRLF end a record outside of quoted values, in which ``""``
    stands for a quote. Blank lines are records. A quote within an unquoted
    value means nothing. A quoted value that is never closed runs to the end of
    its file. Lines are only shuffled if their record crosses into another split.
    """
    raw = spark.read.option("lineSep", "\n").text([path] if isinstance(path, str) else list(path)).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row"), "value",
    )
    states = raw.mapInArrow(_split_states, "file_path string, block_start long, from_outside boolean, from_inside boolean")
    # A row per split; stored, so that Spark knows its size and chooses the join by it.
    lines = raw.join(stored(_chained(states), "split-states"), ["file_path", "block_start"], "left")
    changed = F.raise_error(F.lit("input splits changed between planning and reading"))
    lines = lines.withColumn("inside", F.coalesce("inside", changed.cast("boolean")))

    def records(part: DataFrame) -> DataFrame:
        columns = part.sortWithinPartitions("row").select("file_path", "block_start", "value", "inside")
        return columns.mapInArrow(_records, "file_path string, block_start long, place long, record string, continues boolean, open boolean")

    whole = records(lines).where("NOT continues AND NOT open").drop("continues", "open")
    pieces = records(lines.where("inside OR left_open")).where("continues OR open")
    at = F.struct("block_start", "place")
    along = Window.partitionBy("file_path").orderBy("block_start", "place")
    begun = F.last(F.when(~F.col("continues"), at), ignorenulls=True).over(along)
    joined = pieces.withColumn("begun", begun).groupBy("file_path", "begun").agg(
        F.sort_array(F.collect_list(F.struct("block_start", "place", "record"))).alias("pieces")
    )
    return whole.union(joined.select("file_path", "begun.*", F.array_join("pieces.record", "\n").alias("record")))
