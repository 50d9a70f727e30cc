"""Exports of warehouse tables to flat files, and the flagship flow.

customer, lineitem, events and documents are rendered as fixed-width or CSV
lines with explicit number and timestamp formats, refused rows go to a
quarantine, and written files are read back where the job is a round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.functions.csv import csv_record
from flatspark.functions.hashing import sha256_hex
from flatspark.functions.text import timestamp_text
from flatspark.layout import Layout
from flatspark.sources.fixed_width import format_fixed_width, read_fixed_width, write_fixed_width
from flatspark.sources.storage import job_dir, materialize, run_dir
from flatspark.sources.tables import Landing, spread
from flatspark.sources.text_files import write_lines

CUSTOMER_LAYOUT = Layout(("c_custkey", "c_name", "c_mktsegment"), (10, 20, 14), "windows-1252", True)

LINEITEM_LAYOUT = Layout(
    (
        "l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice",
        "l_discount", "l_tax", "l_returnflag", "l_linestatus", "l_shipdate",
    ),
    (8, 8, 6, 2, 6, 10, 5, 5, 1, 1, 19),
    "windows-1252",
    True,
)

DOCUMENTS_LAYOUT = Layout(("doc_id", "lang", "source", "text"), (12, 8, 16, 4000), "windows-1252", True)


def fixed_decimals(c: Column, digits: int) -> Column:
    """A double as text with exactly ``digits`` fractional digits, rounded half away from zero."""
    return c.try_cast(f"decimal(38,{digits})").cast("string")


def customer_lines(customer: DataFrame) -> DataFrame:
    """c_custkey, status and the 44-character line of each customer."""
    vals = [F.col("c_custkey").cast("string"), F.col("c_name"), F.col("c_mktsegment")]
    return format_fixed_width(customer.select("c_custkey", "c_name", "c_mktsegment"), CUSTOMER_LAYOUT, vals)


def _export_fixed_width(formatted: DataFrame, layout: Layout, out: str, key: str) -> DataFrame:
    formatted = materialize(formatted)
    write_fixed_width(formatted, f"{out}/lines", layout, order_by=[])
    formatted.filter(F.col("status") != "ok").write.mode("overwrite").parquet(f"{out}/quarantine")
    return formatted


def customer_fixed_width_sink(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export customers as a Windows-1252 fixed-width extract (key 10, name 20, segment 14).

    Writes the 'ok' lines after the padded header line; refused rows go to
    ``<out>/quarantine`` with their status.
    """
    out = output_dir or job_dir(spark, "customer_fixed_width_sink", data_dir)
    f = _export_fixed_width(customer_lines(Landing(spark, data_dir).table("customer")), CUSTOMER_LAYOUT, out, "c_custkey")
    return f.select("c_custkey", "status", "line")


def customer_extract_pseudonymize(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write customers as a fixed-width extract, read it back and hide the names.

    The extract is read back from storage with the same layout, header lines
    dropped and fields stripped; the name becomes its SHA-256 (null when empty).
    """
    out = output_dir or run_dir(spark, "customer_extract_pseudonymize")
    customer_fixed_width_sink(spark, data_dir, out)
    back = read_fixed_width(spark, f"{out}/lines", CUSTOMER_LAYOUT)
    return back.select(
        "c_custkey",
        F.when(F.col("c_name") != "", sha256_hex("c_name")).alias("c_name"),
        "c_mktsegment",
    )


def anonymize_derived_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize a people table derived from customers (one person per customer)."""
    c = Landing(spark, data_dir).table("customer")
    key = F.col("c_custkey")
    address = F.when(
        key % 50 != 0,
        F.concat(key.cast("string"), F.lit(" "), F.col("c_mktsegment"), F.lit(" St, Unit "), F.col("c_nationkey").cast("string")),
    )
    people = c.select(
        key.alias("id"),
        F.concat(F.lit("First"), (key % 97).cast("string")).alias("first_name"),
        F.col("c_name").alias("last_name"),
        address.alias("address"),
        F.col("c_nationkey").alias("region_code"),
    )
    return people.select("id", *[sha256_hex(c).alias(c) for c in ("first_name", "last_name", "address")], "region_code")


def lineitem_values(li: DataFrame) -> list[Column]:
    ints = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"]
    dbls = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    return (
        [F.col(c).cast("string") for c in ints]
        + [fixed_decimals(F.col(c), 2) for c in dbls]
        + [F.col("l_returnflag"), F.col("l_linestatus"), timestamp_text("l_shipdate")]
    )


def lineitem_fixed_width_round_trip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write lineitem as an eleven-field Windows-1252 fixed-width file and read it back.

    Rows with a value longer than its width or holding CR/LF go to
    ``<out>/quarantine``. Returns the fields of every written row as read back.
    """
    out = output_dir or run_dir(spark, "lineitem_fixed_width_round_trip")
    li = spread(Landing(spark, data_dir).table("lineitem"))
    formatted = materialize(format_fixed_width(li, LINEITEM_LAYOUT, lineitem_values(li)))
    write_fixed_width(formatted.select("status", "line"), f"{out}/lines", LINEITEM_LAYOUT, order_by=[])
    formatted.filter(F.col("status") != "ok").drop("line").write.mode("overwrite").parquet(f"{out}/quarantine")
    return read_fixed_width(spark, f"{out}/lines", LINEITEM_LAYOUT)


EVENTS_COLUMNS = ("event_id", "ts", "user_id", "event_type", "value", "props")


def events_records(events: DataFrame) -> DataFrame:
    vals = [
        F.col("event_id").cast("string"),
        timestamp_text("ts", 6),
        F.col("user_id").cast("string"),
        F.col("event_type"),
        fixed_decimals(F.col("value"), 6),
        F.col("props"),
    ]
    return events.select("event_id", csv_record(*vals).alias("csv_record"))


def events_csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export events as spreadsheet-style UTF-8 CSV with a header and CRLF after each record."""
    out = output_dir or job_dir(spark, "events_csv_export", data_dir)
    rec = materialize(events_records(Landing(spark, data_dir).table("events")))
    # The header is the only row of the first partition, hence the first part file.
    # Plain text keeps line breaks within quoted fields as they are.
    header = spark.range(0, 1, 1, 1).select(F.lit(",".join(EVENTS_COLUMNS)).alias("csv_record"))
    write_lines(header.unionByName(rec.select("csv_record")), f"{out}/csv", order_by=[], value="csv_record", line_sep="\r\n")
    return rec.select("event_id", "csv_record")


def documents_fixed_width_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export documents to a Windows-1252 fixed-width file (doc_id 12, lang 8, source 16, text 4000).

    Texts with line breaks, characters outside Windows-1252 or excess length
    are refused into ``<out>/quarantine`` with their status.
    """
    out = output_dir or job_dir(spark, "documents_fixed_width_export", data_dir)
    d = Landing(spark, data_dir).table("documents").select("doc_id", "lang", "source", "text")
    vals = [F.col("doc_id").cast("string"), F.col("lang"), F.col("source"), F.col("text")]
    f = _export_fixed_width(format_fixed_width(d, DOCUMENTS_LAYOUT, vals).drop("text"), DOCUMENTS_LAYOUT, out, "doc_id")
    return f.select("doc_id", "status", "line")


# Expected-result SQL (DuckDB) for anonymize_derived_people.
DERIVED_PEOPLE_DIGESTS_SQL = r"""
SELECT c_custkey AS id, sha256('First' || (c_custkey % 97)) AS first_name, sha256(c_name) AS last_name,
  sha256(CASE WHEN c_custkey % 50 <> 0 THEN c_custkey || ' ' || c_mktsegment || ' St, Unit ' || c_nationkey END)
    AS address,
  c_nationkey AS region_code
FROM customer
"""

_CUSTOMER_STATUS_SQL = r"""
WITH v AS (
  SELECT c_custkey, CAST(c_custkey AS VARCHAR) AS k, coalesce(c_name, '') AS n, coalesce(c_mktsegment, '') AS s
  FROM customer
), st AS (
  SELECT *, CASE
    WHEN regexp_matches(k || n || s, '[\r\n]') THEN 'newline'
    WHEN regexp_matches(k || n || s, '[^\x{00}-\x{7F}\x{A0}-\x{FF}€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]') THEN 'unmappable'
    WHEN length(k) > 10 OR length(n) > 20 OR length(s) > 14 THEN 'overflow'
    ELSE 'ok' END AS status
  FROM v
)"""

# Expected-result SQL (DuckDB) for customer_fixed_width_sink.
CUSTOMER_EXTRACT_LINES_SQL = _CUSTOMER_STATUS_SQL + r"""
SELECT c_custkey, status, CASE WHEN status = 'ok' THEN rpad(k, 10, ' ') || rpad(n, 20, ' ') || rpad(s, 14, ' ') END AS line
FROM st
"""

# Expected-result SQL (DuckDB) for customer_extract_pseudonymize: values read back are
# the written values without surrounding spaces.
CUSTOMER_EXTRACT_DIGESTS_SQL = _CUSTOMER_STATUS_SQL + r"""
SELECT trim(k) AS c_custkey, sha256(NULLIF(trim(n), '')) AS c_name, trim(s) AS c_mktsegment
FROM st WHERE status = 'ok'
"""
