"""Fixed-width line operators: de-duplication, decoding, field slicing and formatting.

A landed fixed-width file is a set of ``fw_lines`` rows (file_id, line_no, raw
bytes, terminator). The operators here attach each file's layout, decode the
bytes, decide whether the file can be converted and cut lines into fields. All
of it is column expressions and equi-joins on ``file_id`` and a piece of the
file, so one huge file cannot pin the work to a single task; the per-file
"every line decodes" check is a grouped aggregate over the lines as read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatspark.functions.charset import UTF_8, cp1252_decodable, decode_cp1252, decode_line, decode_utf8, utf8_decodable
from flatspark.functions.csv import csv_record_from_array
from flatspark.functions.text import computed_once, pad_right, strip_ws

# Tasks that one file's lines are spread over when lines are joined to their files.
PIECES = 16


def join_files(lines: DataFrame, files: DataFrame, how: str = "inner", pieces: int = PIECES) -> DataFrame:
    """Join lines to a table of files on ``file_id`` and a piece of the file.

    Every file's row stands for each of its ``pieces``, and a line's number
    decides its piece. Where the join shuffles, a very large file is thus
    spread over ``pieces`` tasks. The result keeps ``_piece``, so that a second
    join to files needs no further shuffle.
    """
    if "_piece" not in lines.columns:
        lines = lines.withColumn("_piece", F.coalesce(F.pmod("line_no", F.lit(pieces)), F.lit(0)).cast("int"))
    files = files.withColumn("_piece", F.explode(F.array(*[F.lit(p) for p in range(pieces)])))
    return lines.join(files, ["file_id", "_piece"], how)


def lines_of(fw_lines: DataFrame, files: DataFrame, columns: tuple[str, ...] = ("raw",)) -> DataFrame:
    """The lines of ``files`` with the columns of both, as often as they landed.

    A task holds only its files in memory, and lines pass by them unsorted.
    """
    return join_files(fw_lines.select("file_id", "line_no", *columns), files.hint("shuffle_hash"))


def unique_lines(fw_lines: DataFrame, files: DataFrame, columns: tuple[str, ...] = ("raw",)) -> DataFrame:
    """The lines of ``files`` with the columns of both, each (file_id, line_no) once.

    A line landed twice is an identical copy. Other files' lines go before
    anything is compared.
    """
    return lines_of(fw_lines, files, columns).distinct()


def split_fields(text: Column, starts: Column, widths: Column) -> Column:
    """Array of stripped field values cut from ``text`` at the given 1-based starts and widths."""
    places = F.arrays_zip(starts.alias("s"), widths.alias("w"))
    return computed_once(text, lambda t: F.transform(places, lambda p: strip_ws(F.substring(t, p["s"], p["w"]))))


def rebuild_line(fields: Column, widths: Column) -> Column:
    """Fields padded on the right to their widths (never cut) and concatenated."""
    return F.array_join(
        F.transform(F.arrays_zip(fields.alias("v"), widths.alias("w")), lambda p: pad_right(p["v"], p["w"])),
        "",
    )


def fixed_width_files(
    landed_files: DataFrame, catalog: DataFrame, layout_id: Column | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Fixed-width deliveries with their layout and a rejection reason before decoding.

    ``layout_id`` overrides the file's own layout (a request may name another).
    reject_reason: missing_layout, count_mismatch, bad_width or
    unsupported_charset; null when the file may be decoded.
    """
    files = landed_files.filter(F.col("file_format") == "fixed_width")
    lid = F.col("layout_id") if layout_id is None else layout_id
    files = files.select(
        "file_id", "path", "source_system", "business_date", "received_at", *keep, lid.alias("layout_id")
    )
    cat = catalog.select(
        "layout_id", "names", "widths", "starts", "total_width", "charset", "header_on", "personal",
        "reason", "convertible", F.lit(True).alias("layout_found"),
    )
    j = files.join(cat, "layout_id", "left")
    reject = (
        F.when(F.col("layout_found").isNull(), F.lit("missing_layout"))
        .when(~F.col("convertible"), F.col("reason"))
    )
    return j.withColumn("reject_reason", reject).drop("layout_found", "reason", "convertible")


def _lines_with_layout(fw_lines: DataFrame, files: DataFrame, take: Callable[..., DataFrame] = unique_lines) -> DataFrame:
    # Lines meet only the narrow (file_id, layout_id) table; the layout's arrays
    # come from a broadcast of one row per layout, a table of fixed size.
    layouts = files.select(
        "layout_id", "names", "widths", "starts", "total_width", "charset", "header_on", "personal"
    ).dropDuplicates(["layout_id"])
    return take(fw_lines, files.select("file_id", "layout_id")).join(F.broadcast(layouts), "layout_id")


def decoded_lines(fw_lines: DataFrame, files: DataFrame, shape_checked: bool = True, unique: bool = True) -> DataFrame:
    """Lines of files with a supported charset, decoded, each once unless ``unique`` is off.

    Adds text (null when not ok), ok and chars to each line, with the file's
    layout columns. With ``shape_checked`` (the default) files rejected before
    decoding contribute no lines; without it, every file whose layout exists
    and names a supported charset is decoded, whatever its widths.
    """
    keep = F.col("reject_reason").isNull() if shape_checked else F.col("charset").isNotNull()
    lines = _lines_with_layout(fw_lines, files.filter(keep), unique_lines if unique else lines_of)
    text, ok = decode_line(F.col("raw"), F.col("charset"))
    return lines.withColumns({"text": text, "ok": ok}).withColumn("chars", F.length("text"))


def file_decode_status(fw_lines: DataFrame, files: DataFrame, key: str = "file_id") -> DataFrame:
    """``key`` and all_ok (every line decodes) of the files that have lines and no other fault.

    Repeated lines don't change the answer, so lines are aggregated where they
    are read and only one row per file and task is shuffled.
    """
    checks = fw_lines.groupBy("file_id").agg(
        F.bool_and(utf8_decodable(F.col("raw"))).alias("_utf8"),
        F.bool_and(cp1252_decodable(F.col("raw"))).alias("_cp1252"),
    )
    usable = files.filter(F.col("reject_reason").isNull())
    all_ok = F.when(F.col("charset") == UTF_8, F.col("_utf8")).otherwise(F.col("_cp1252"))
    return usable.join(checks, "file_id").select(key, all_ok.alias("all_ok"))


def accepted_lines(fw_lines: DataFrame, files: DataFrame, status: DataFrame) -> DataFrame:
    """Unique lines of files whose every line decodes, with text, is_header and the sliced fields.

    ``status`` is the :func:`file_decode_status` of the files.
    """
    good = files.join(status.filter("all_ok").select("file_id"), "file_id", "left_semi")
    raw = F.col("raw")
    text = F.when(F.col("charset") == UTF_8, decode_utf8(raw)).otherwise(decode_cp1252(raw))
    return _lines_with_layout(fw_lines, good).withColumn("text", text).withColumns(
        {
            "is_header": F.col("header_on") & (F.col("line_no") == 1),
            "fields": split_fields(F.col("text"), F.col("starts"), F.col("widths")),
        }
    )


def with_csv_record(df: DataFrame, fields: str = "fields") -> DataFrame:
    return df.withColumn("csv_record", csv_record_from_array(F.col(fields)))


def rejected_files(files: DataFrame, status: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every fixed-width delivery that cannot be converted, with its reason and the ``keep`` columns."""
    early = files.filter(F.col("reject_reason").isNotNull()).select("file_id", *keep, F.col("reject_reason").alias("reason"))
    late = files.join(status.filter(~F.col("all_ok")), "file_id", "left_semi")
    return early.unionByName(late.select("file_id", *keep, F.lit("undecodable").alias("reason")))
