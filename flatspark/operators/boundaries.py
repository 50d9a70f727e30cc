"""Field boundaries of fixed-width files, found from their lines alone.

Where a field begins, its padding ends: many lines have a run of spaces before
the same position, or change between digits and letters there. Each task counts
such marks by position for its own lines, the counts are added up, and the cuts
that leave the fewest marks inside a field are chosen for each file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What is counted at each position: text after two spaces, two spaces after text,
# a letter after a digit, a digit after a letter, and digits.
MARKS = ("begins", "ends", "to_letter", "to_digit", "digits")

# The share of lines that must speak for a cut; a digit after a letter says less, since many codes begin with a letter.
CUT_COST, TO_DIGIT, NARROW = 0.3, 0.4, 0.3
# Where nearly all padding ends at one position, the text after it isn't right-aligned.
ALIGNED, ALIGNED_COST = 0.95, 0.5


def _marks(texts: list[str], width: int) -> np.ndarray:
    """Counts of each mark at each position, of texts of at most ``width`` characters."""
    chars = np.array(texts, f"U{width}").view(np.uint32).reshape(len(texts), width)
    space = np.isin(chars, (0, 32, 0xA0))
    digit = (chars >= 48) & (chars <= 57)
    letter = ((chars | 32) >= 97) & ((chars | 32) <= 122) | (chars >= 0xC0)
    found = np.zeros((len(MARKS), width), np.int64)
    found[0, 2:] = (space[:, :-2] & space[:, 1:-1] & ~space[:, 2:]).sum(axis=0)
    found[1, 1:-1] = (~space[:, :-2] & space[:, 1:-1] & space[:, 2:]).sum(axis=0)
    found[2, 1:] = (digit[:, :-1] & letter[:, 1:]).sum(axis=0)
    found[3, 1:] = (letter[:, :-1] & digit[:, 1:]).sum(axis=0)
    found[4] = digit.sum(axis=0)
    return found


def _count(cells: int = 1 << 22):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            files, widths = batch.column("file_id").to_numpy(), batch.column("width").to_numpy()
            texts = np.array(batch.column("text").to_pylist(), object)
            for file_id in np.unique(files):
                own = np.flatnonzero(files == file_id)
                width = int(widths[own[0]])
                step = max(1, cells // width)
                for i in range(0, len(own), step):
                    found = _marks(list(texts[own[i : i + step]]), width)
                    held[file_id, width] = held.get((file_id, width), 0) + found
            if sum(width for _, width in held) > cells:
                yield flushed(held)
                held = {}
        if held:
            yield flushed(held)

    def flushed(held: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([f for f, _ in held], pa.int64()), pa.array([h.ravel() for h in held.values()], pa.list_(pa.int64()))],
            ["file_id", "marks"],
        )

    return count


def field_starts(marks: np.ndarray, lines: int, first_line: str) -> list[int]:
    """The 0-based field starts that leave the fewest marks inside fields.

    A field's text stands at its left, so that no text follows padding in it, or
    at its right, so that no padding follows text. Where the first line is a
    header, its names begin where fields do.
    """
    width = marks.shape[1]
    begins, ends, to_letter, to_digit, digits = marks / max(lines, 1)
    inside = to_letter + TO_DIGIT * to_digit
    allowed = np.ones(width, bool)
    head = np.array(list(first_line.ljust(width)))
    if len(head) == width and any(c.isalpha() and share > 0.95 for c, share in zip(head, digits)):
        allowed = head != " "
        inside[1:] += 0.5 * (allowed[1:] & ~allowed[:-1])
    places = np.flatnonzero(allowed & (np.maximum(begins, ends) + inside > 0.02))
    places = np.concatenate(([0], places[places > 0], [width]))
    left, right = (np.concatenate(([0], np.cumsum(x + inside))) for x in (begins, ends))
    aligned_before = np.maximum.accumulate(np.concatenate(([0], np.where(begins > ALIGNED, np.arange(width), 0))))
    cost, before = np.zeros(len(places)), np.zeros(len(places), int)
    for i in range(1, len(places)):
        start, end = places[:i], places[i]
        # Marks after a field's first position and before its end contradict it.
        aligned = aligned_before[end] > start
        within = np.minimum(left[end] - left[start + 1], right[end] - right[start + 1] + ALIGNED_COST * aligned)
        total = cost[:i] + within + CUT_COST + NARROW * (end - start == 1)
        before[i] = np.argmin(total)
        cost[i] = total[before[i]]
    starts, at = [], len(places) - 1
    while at:
        at = before[at]
        starts.append(int(places[at]))
    return starts[::-1]


def _starts(marks: pa.Array, lines: pa.Array, first_line: pa.Array) -> pa.Array:
    rows = zip(marks, lines.to_pylist(), first_line.to_pylist())
    return pa.array([field_starts(m.values.to_numpy().reshape(len(MARKS), -1), n, head or "") for m, n, head in rows], pa.list_(pa.int32()))


def record_widths(lines: DataFrame) -> DataFrame:
    """``file_id, lines, width``: the length of at least half of a file's lines, or else the least that 99 % don't exceed.

    Blank lines don't count.
    """
    lengths = lines.where("text != ''").groupBy("file_id", F.length("text").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    common = F.max(F.struct("n", "length"))
    most = F.expr("percentile(length, 0.99, n)")
    return lengths.groupBy("file_id").agg(
        F.sum("n").alias("lines"), F.when(common["n"] * 2 >= F.sum("n"), common["length"]).otherwise(F.ceil(most)).cast("int").alias("width")
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Field starts and widths of every file in ``file_id, line_no, text``.

    Returns ``file_id, lines, width, field_starts`` (from 1) and ``widths``.
    Lines longer than the file's usual length are left out: something in them
    is shifted. Files with blank lines only have no row.
    """
    sizes = record_widths(lines)
    fit = lines.join(sizes, "file_id").where("text != '' AND length(text) <= width")
    counted = fit.select("file_id", "width", "text").mapInArrow(_count(), "file_id long, marks array<long>")
    summed = counted.select("file_id", F.posexplode("marks").alias("place", "n")).groupBy("file_id", "place").agg(F.sum("n").alias("n"))
    marks = summed.groupBy("file_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "n"))), lambda x: x["n"]).alias("marks"))
    first = lines.where("line_no = 1").groupBy("file_id").agg(F.min("text").alias("first_line"))
    files = marks.join(sizes, "file_id").join(first, "file_id", "left")
    found = files.withColumn("starts", F.arrow_udf(_starts, "array<int>")("marks", "lines", "first_line"))
    ends = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array("width"))
    return found.select(
        "file_id", "lines", "width", F.transform("starts", lambda s: s + 1).alias("field_starts"),
        F.zip_with(ends, "starts", lambda e, s: e - s).alias("widths"),
    )
