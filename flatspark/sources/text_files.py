"""Line-numbered reading and ordered writing of text files.

Reading: Spark splits large files across tasks, so a line's position in its
file is not known to the task that reads it. Each split's lines are numbered
from the split's first row id, and a small per-split count table, summed in
split order, gives every split its offset in the file. Only that per-split
table is aggregated; the lines themselves are never grouped.

Writing: rows are range-partitioned and sorted on the caller's order keys, so
each part file holds one contiguous, ordered stretch and the part files of a
folder, taken in name order, form the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatspark.functions.charset import C1_CP1252, C1_LATIN1, UTF_8, WINDOWS_1252, to_latin1_carrier
from flatspark.sources.storage import stored

# Characters that cannot occur in lines; they disable quoting, separation and
# comments when the CSV source reads or writes plain lines.
_LATIN1_CARRIER = str.maketrans(C1_CP1252, C1_LATIN1)
_NO_SEP, _NO_QUOTE, _NO_ESCAPE, _NO_COMMENT = "\uffff", "\ufdd0", "\ufdd1", "\ufffe"


def read_split_lines(spark: SparkSession, path: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Lines of text files as (file_path, block_start, rid, value), and a row per input split.

    Within a split, lines have consecutive row ids from its ``first_rid``; it has ``n`` lines.
    """
    raw = spark.read.text([path] if isinstance(path, str) else list(path)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("rid"),
        "value",
    )
    return raw, raw.groupBy("file_path", "block_start").agg(F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n"))


def read_numbered_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Lines of text files as (file_path, line_no, value).

    line_no is 1-based within each physical file. LF, CRLF and a lone CR end a
    line; blank lines are kept. ``value`` holds the raw bytes of the line as a
    string: cast it to binary to decode another charset.
    """
    raw, splits = read_split_lines(spark, path)
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # A row per split; stored, so that Spark knows its size and chooses the join by it.
    joined = raw.join(stored(splits, "split-offsets"), ["file_path", "block_start"], "left")
    changed = F.raise_error(F.lit("input splits changed between planning and reading"))
    offset = F.coalesce("offset", changed.cast("bigint"))
    return joined.select("file_path", (offset + F.col("rid") - F.col("first_rid") + 1).alias("line_no"), "value")


def read_lines_below_header(spark: SparkSession, path: str | Sequence[str], places: Sequence[Column] = ()) -> DataFrame:
    """The lines of UTF-8 text files, ``value``, without the first of each file and without blank ones.

    The CSV reader tells a file's first line from the start of a later split,
    so nothing has to be numbered. ``places`` are columns that say where a line stood.
    """
    reader = spark.read.schema("value string").options(
        header=True, enforceSchema=True, sep=_NO_SEP, quote=_NO_QUOTE, escape=_NO_ESCAPE, nullValue=_NO_QUOTE
    )
    return reader.csv([path] if isinstance(path, str) else list(path)).select(*places, "value")


def write_lines(
    lines: DataFrame,
    path: str,
    order_by: Sequence[str],
    value: str = "value",
    partition_by: Sequence[str] = (),
    line_sep: str = "\n",
    charset: str = UTF_8,
    dynamic_overwrite: bool = False,
    header: str | None = None,
    placed: bool = False,
) -> None:
    """Write one text line per row, in ``order_by`` order, each followed by ``line_sep``.

    With ``placed`` the partitions already hold one range of the keys each, in
    order, and rows are only sorted within them.

    With ``partition_by`` each key value gets its own folder. UTF-8 goes
    through the text writer; Windows-1252 through the CSV writer used as a
    plain line writer with an ISO-8859-1 carrier, which yields the exact bytes.
    With ``header``, every part file starts with that line, so each part is a
    complete file of its own. Values must not hold CR or LF; callers refuse
    those first.
    """
    keys = [*partition_by, *order_by]
    if order_by:
        ordered = (lines if placed else lines.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    elif partition_by:
        ordered = lines.sortWithinPartitions(*partition_by)
    else:
        ordered = lines
    out = ordered.select(*partition_by, F.col(value).alias("value"))
    if charset == WINDOWS_1252:
        out = out.select(*partition_by, to_latin1_carrier(F.col("value")).alias("value"))
        if header is not None:
            header = header.translate(_LATIN1_CARRIER)
    if header is not None:
        out = out.withColumnRenamed("value", header)
    w = out.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if dynamic_overwrite:
        w = w.option("partitionOverwriteMode", "dynamic")
    if charset == UTF_8 and header is None:
        w.option("lineSep", line_sep).text(path)
    elif charset in (UTF_8, WINDOWS_1252):
        (
            w.option("sep", _NO_SEP)
            .option("quote", _NO_QUOTE)
            .option("escape", _NO_ESCAPE)
            .option("comment", _NO_COMMENT)
            .option("header", header is not None)
            .option("encoding", "ISO-8859-1" if charset == WINDOWS_1252 else "UTF-8")
            .option("lineSep", line_sep)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", "")
            .option("nullValue", "")
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported charset {charset!r}")
