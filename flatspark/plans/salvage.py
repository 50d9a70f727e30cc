"""Recovers what can be read of fixed-width files that the converter rejects whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.functions.charset import CP037, UTF_8, WINDOWS_1252, decode_cp037, decode_line
from flatspark.functions.text import pad_right
from flatspark.operators.fixed_width import (
    file_decode_status,
    fixed_width_files,
    rejected_files,
    split_fields,
    unique_lines,
    with_csv_record,
)
from flatspark.operators.layouts import layout_catalog
from flatspark.plans.fixed_width_jobs import CONVERSION_COLUMNS, write_conversion
from flatspark.sources.storage import job_dir, materialize
from flatspark.sources.tables import Landing


def _decode(raw: Column, charset: Column) -> tuple[Column, Column]:
    """(text, ok) in a converter's charset or the mainframe's, in which every byte is a character."""
    text, ok = decode_line(raw, charset)
    mainframe = charset == F.lit(CP037)
    return F.when(mainframe, decode_cp037(raw)).otherwise(text), F.coalesce(mainframe | ok, F.lit(False))


def readable_layouts(layouts: DataFrame) -> DataFrame:
    """Layouts with sound names and widths in a charset that can be read, the mainframe's included.

    ``head`` is the header line that a file of the layout begins with, without
    trailing spaces; null where the layout has none.
    """
    mainframe = layouts.where(F.lower("fixed_width_encoding") == CP037).select("layout_id", F.lit(CP037).alias("_mainframe"))
    sound = layout_catalog(layouts).where("widths IS NOT NULL").join(mainframe, "layout_id", "left")
    sound = sound.withColumn("charset", F.coalesce("charset", "_mainframe")).where("charset IS NOT NULL")
    padded = F.transform(F.arrays_zip("names", "widths"), lambda p: pad_right(F.coalesce(p["names"], F.lit("")), p["widths"]))
    head = F.when(F.col("header_on"), F.rtrim(F.array_join(padded, "")))
    return sound.select("layout_id", "names", "widths", "starts", "charset", "header_on", head.alias("head"))


def layouts_by_header(first_lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """``file_id, layout_id`` of the files whose first line, ``raw``, is a layout's header; the lowest layout wins."""
    charset = F.explode(F.array(*[F.lit(c) for c in (UTF_8, WINDOWS_1252, CP037)])).alias("charset")
    read = first_lines.select("file_id", "raw", charset)
    text, ok = _decode(F.col("raw"), F.col("charset"))
    heads = read.where(ok).select("file_id", "charset", F.rtrim(text).alias("head"))
    return heads.join(layouts, ["charset", "head"]).groupBy("file_id").agg(F.min("layout_id").alias("layout_id"))


def fixed_width_salvage(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The readable lines of every fixed-width file that the converter rejects.

    A file may be rejected for one bad byte, for its layout or for a mainframe
    charset (EBCDIC). It is read under its own layout where that is usable, else
    under the one whose header line the file begins with. An undecodable line
    costs no other line.

    Writes ``<out>/csv/file_id=<id>/`` (records in line order, CRLF),
    ``<out>/rejected`` (files given up, with the converter's reason) and
    ``<out>/quarantine`` (undecodable lines with their raw bytes). Returns a row
    per recovered line.
    """
    out = output_dir or job_dir(spark, "fixed_width_salvage", data_dir)
    land = Landing(spark, data_dir)
    files = fixed_width_files(land.landed_files, layout_catalog(land.layouts))
    rejected = materialize(rejected_files(files, file_decode_status(land.fw_lines, files), keep=("layout_id",)))
    layouts = materialize(readable_layouts(land.layouts))
    own = rejected.join(layouts.select("layout_id"), "layout_id", "left_semi").select("file_id", "layout_id")
    unread = rejected.select("file_id").join(own, "file_id", "left_anti")
    first_lines = land.fw_lines.where("line_no = 1").join(unread, "file_id", "left_semi")
    found = materialize(own.union(layouts_by_header(first_lines, layouts)))

    lines = unique_lines(land.fw_lines, found).join(layouts, "layout_id")
    text, ok = _decode(F.col("raw"), F.col("charset"))
    lines = lines.withColumns({"text": text, "ok": ok, "is_header": F.col("header_on") & (F.col("line_no") == 1)})
    lines = lines.withColumn("fields", F.when(F.col("ok"), split_fields(F.col("text"), F.col("starts"), F.col("widths"))))
    lines = materialize(with_csv_record(lines).select(*CONVERSION_COLUMNS, "layout_id", "ok", F.when(~F.col("ok"), F.col("raw")).alias("raw")))
    rows = lines.where("ok").select("file_id", "line_no", "layout_id", "is_header", "fields", "csv_record")
    write_conversion(rows, rejected.join(found, "file_id", "left_anti").select("file_id", "reason"), out)
    lines.where("NOT ok").select("file_id", "line_no", "layout_id", "raw").write.mode("overwrite").parquet(f"{out}/quarantine")
    return rows
