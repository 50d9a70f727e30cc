"""CSV files: Spark's CSV source for reading, spreadsheet-style records for writing.

Spark's CSV writer escapes quotes with a backslash and writes empty strings as
``""``; spreadsheet tools expect doubled quotes and bare empty fields. Records
are therefore built with :func:`flatspark.functions.csv.csv_record` and
written as text, which also keeps values with embedded line breaks intact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatspark.functions.csv import csv_record, with_csv_values
from flatspark.sources.csv_records import read_csv_records
from flatspark.sources.text_files import read_lines_below_header, write_lines


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
    infer_schema: bool = False,
    header: bool = True,
    doubled_quotes: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header.

    Without ``schema`` or ``infer_schema`` every column is text, which is what
    pseudonymization needs: inference turns '007' into 7 and costs a full
    extra pass. ``doubled_quotes`` reads "" as a quote (spreadsheet dialect);
    ``multi_line`` allows quoted line breaks; large files are still read in many
    splits, except with ``infer_schema``. Line breaks in values become LF.
    """
    r = spark.read.option("header", header).option("multiLine", multi_line)
    if doubled_quotes:
        r = r.option("escape", '"')
    if schema is not None:
        r = r.schema(schema)
    elif infer_schema:
        r = r.option("inferSchema", True)
    paths = path if isinstance(path, str) else list(path)
    if not multi_line or infer_schema or not doubled_quotes:
        return r.csv(paths)
    wanted = r.csv(paths).schema  # without inference only a first record is read
    records = read_csv_records(spark, paths).where(F.rtrim("record", F.lit("\r")) != "")
    if header:
        records = records.where("block_start > 0 OR place > 0")
    text = F.regexp_replace(F.replace("record", F.lit("\r\n"), F.lit("\n")), "\r\\z", "")
    return records.select(F.from_csv(text, wanted.simpleString(), {"escape": '"', "multiLine": "true"}).alias("r")).select("r.*")


def read_csv_values(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """The header names of a CSV file and its records as arrays, ``values``, in either quoting dialect.

    Each line is a record, even where a quoted value holds a line break; blank
    lines are none. An empty field is null.
    """
    head = with_csv_values(spark.read.text(path).limit(1), "value").first()
    names = [n or "" for n in head["values"]] if head else []
    return names, with_csv_values(read_lines_below_header(spark, path), "value").select("values")


def header_record(names: Sequence[str]) -> str:
    """The names as a CSV record."""
    return ",".join(_quote_name(n) for n in names)


def _quote_name(name: str) -> str:
    if any(c in name for c in ',"\r\n'):
        return '"' + name.replace('"', '""') + '"'
    return name


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    order_by: Sequence[str] = (),
    line_sep: str = "\r\n",
) -> None:
    """Write ``df`` as spreadsheet-style UTF-8 CSV: comma, minimal quoting, doubled quotes.

    With ``header`` the output's first line names the columns. Rows are written
    in ``order_by`` order when given, else in arrival order; either way the
    part files, taken in name order, form the file. The header row has a null
    sort key, and nulls sort first.
    """
    cols = df.columns
    src = df if order_by else df.withColumn("_arrival", F.monotonically_increasing_id())
    keys = list(order_by) or ["_arrival"]
    rec = src.select(F.struct(*keys).alias("_k"), csv_record(*[F.col(c) for c in cols]).alias("value"))
    if header:
        names = header_record(cols)
        heads = df.sparkSession.range(1).select(
            F.lit(None).cast(rec.schema["_k"].dataType).alias("_k"), F.lit(names).alias("value")
        )
        rec = heads.unionByName(rec)
    write_lines(rec, path, order_by=["_k"], line_sep=line_sep)
