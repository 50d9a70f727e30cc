"""Calls for files given by path: convert fixed-width files to CSV, pseudonymize a CSV file."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flatspark.functions.charset import UTF_8, cp1252_encodable, decode_line
from flatspark.functions.csv import csv_record, csv_record_from_array, quote_field, with_csv_values
from flatspark.functions.hashing import DEFAULT_PERSONAL_COLUMNS, sha256_hex
from flatspark.functions.text import computed_once
from flatspark.layout import Layout
from flatspark.operators.budget import scan_budget, split_cap
from flatspark.operators.fixed_width import split_fields
from flatspark.sources.delimited import header_record, read_csv_values
from flatspark.sources.storage import stored
from flatspark.sources.text_files import read_lines_below_header, read_numbered_lines, write_lines


def convert_fixed_width_files(spark: SparkSession, path: str | Sequence[str], layout: Layout, out: str) -> DataFrame:
    """Convert the fixed-width files at ``path`` to CSV in the layout's CSV charset.

    Every line becomes a record, line 1 included, so a file's own header is
    carried over. Each file goes to ``<out>/csv/file=<name>/``, records in line
    order with CRLF after each. A file with a line that its charset can't
    decode, or with a record that the CSV charset can't hold, is rejected as a
    whole: ``<out>/rejected`` lists it as undecodable or unmappable. File names
    must differ. Returns file, record_no, is_header and csv_record of what was
    written.
    """
    lines = read_numbered_lines(spark, path)
    text, ok = decode_line(F.col("value").cast("binary"), F.lit(layout.encoding))
    fields = split_fields(text, F.lit(list(layout.starts)), F.lit(list(layout.widths)))
    record = computed_once(fields, csv_record_from_array)
    fits = F.lit(True) if layout.csv_encoding == UTF_8 else cp1252_encodable(F.col("csv_record"))
    every = stored(
        lines.select(
            F.url_decode(F.element_at(F.split("file_path", "/"), -1)).alias("file"), F.col("line_no").alias("record_no"),
            (F.lit(layout.header) & (F.col("line_no") == 1)).alias("is_header"), record.alias("csv_record"),
            ok.alias("_ok"),
        ),
        "converted-files",
    )
    reason = F.when(~F.bool_and("_ok"), F.lit("undecodable")).when(~F.bool_and(fits), F.lit("unmappable"))
    rejected = stored(every.groupBy("file").agg(reason.alias("reason")).filter("reason IS NOT NULL"), "rejected-files")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    rows = every.join(rejected, "file", "left_anti").select("file", "record_no", "is_header", "csv_record")
    write_lines(
        rows, f"{out}/csv", order_by=["record_no"], value="csv_record", partition_by=["file"], line_sep="\r\n",
        charset=layout.csv_encoding,
    )
    return rows


def _cap_bytes(executor_memory: str | None, num_executors: int) -> int | None:
    if executor_memory is None:
        return None
    found = split_cap(executor_memory, num_executors)
    if found is None:
        raise ValueError(f"unusable memory setting {executor_memory!r}")
    return found[1]


def anonymize_csv_file(
    spark: SparkSession,
    path: str,
    out: str,
    columns: Sequence[str] = DEFAULT_PERSONAL_COLUMNS,
    executor_memory: str | None = None,
    num_executors: int = 1,
) -> tuple[int, float]:
    """Write the CSV file at ``path`` to ``out`` with ``columns`` hashed; return (rows written, seconds).

    All values are read as text, under the file's own header, in whose order
    they are written. Each line is a record; blank lines are none. In a quoted
    value both "" and \\" stand for a quote. Too short a record gets empty
    fields, and surplus ones are dropped. A missing column fails the call
    before anything is written; case doesn't matter in names. With
    ``executor_memory``, such as '4g', input splits are capped to a tenth of
    all executors' memory while the job runs. Every part file begins with the
    header.
    """
    with scan_budget(spark, _cap_bytes(executor_memory, num_executors)):
        start = time.perf_counter()
        names, records = read_csv_values(spark, path)
        wanted = {c.lower() for c in columns}
        missing = wanted - {n.lower() for n in names}
        if missing:
            raise AnalysisException(f"no column {', '.join(sorted(missing))} in {path}")
        values = [F.get("values", F.lit(i)) for i in range(len(names))]
        hashed = [sha256_hex(v) if n.lower() in wanted else v for n, v in zip(names, values)]
        written = Observation("written")
        lines = records.select(csv_record(*hashed).alias("value")).observe(written, F.count(F.lit(1)).alias("rows"))
        write_lines(lines, out, order_by=[], line_sep="\r\n", header=header_record(names))
        return int(written.get["rows"]), time.perf_counter() - start


def anonymize_csv_files(
    spark: SparkSession,
    path: str | Sequence[str],
    out: str,
    columns: Sequence[str] = DEFAULT_PERSONAL_COLUMNS,
    executor_memory: str | None = None,
    num_executors: int = 1,
) -> DataFrame:
    """Do for each of the CSV files at ``path`` what :func:`anonymize_csv_file` does for one, in a single job.

    Each file keeps its own header and goes to ``<out>/csv/file=<name>/``, one
    ``part`` for each of its input splits, and each part begins with the
    header. A file without one of ``columns`` is left out as a whole. File
    names must differ. Returns and writes to ``<out>/report`` a row per file:
    ``file``, ``missing`` columns, the ``rows`` written and the ``seconds``
    that the job took.
    """
    wanted = F.array(*[F.lit(c.lower()) for c in sorted(set(columns))])
    split = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("part")]
    row = F.monotonically_increasing_id().alias("row")
    with scan_budget(spark, _cap_bytes(executor_memory, num_executors)):
        start = time.perf_counter()
        text = spark.read.text([path] if isinstance(path, str) else list(path)).select(*split, row, "value")
        splits = text.groupBy("file_path", "part").agg(
            F.min_by("value", "row").alias("first"), F.count_if(F.col("value").rlike(r"[^\x00-\x20]")).alias("lines")
        )
        splits = stored(splits, "csv-splits")
        heads = with_csv_values(splits.where("part = 0").select("file_path", "first"), "first")
        names = F.transform("values", lambda n: F.coalesce(n, F.lit("")))
        heads = heads.select("file_path", names.alias("names")).withColumn(
            "missing", F.array_except(wanted, F.transform("names", F.lower))
        )
        name = F.coalesce(F.url_decode(F.element_at(F.split("file_path", "/"), -1)), F.lit(""))
        heads = stored(heads.withColumn("file", name), "csv-headers")
        kept = splits.join(heads.where(F.size("missing") == 0), "file_path").select("file_path", "part", "file", "names")

        records = with_csv_values(read_lines_below_header(spark, path, split + [row]), "value").join(kept, ["file_path", "part"])
        personal = lambda n: F.array_contains(wanted, F.lower(n))
        fields = F.transform("names", lambda n, i: F.when(personal(n), sha256_hex(F.get("values", i))).otherwise(F.get("values", i)))
        lines = records.select("file", "part", "row", csv_record_from_array(fields).alias("value"))
        headers = kept.select("file", "part", F.lit(-1).cast("long").alias("row"), F.array_join(F.transform("names", quote_field), ",").alias("value"))
        ordered = headers.union(lines).repartition("file", "part").sortWithinPartitions("file", "part", "row")
        ordered.select("file", "part", "value").write.mode("overwrite").partitionBy("file", "part").option("lineSep", "\r\n").text(f"{out}/csv")
        seconds = time.perf_counter() - start
    rows = splits.groupBy("file_path").agg((F.sum("lines") - 1).alias("rows"))
    written = F.when(F.size("missing") == 0, F.greatest("rows", F.lit(0))).otherwise(0)
    report = heads.join(rows, "file_path").select("file", "missing", written.alias("rows"), F.lit(seconds).alias("seconds"))
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.schema(report.schema).parquet(f"{out}/report")
