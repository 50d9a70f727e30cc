"""Jobs over landed fixed-width files: decoding, conversion to CSV, slicing,
header checks, quarantines and pseudonymized conversion.

All share one plan shape: unique lines are joined to their file's layout on
``file_id``, decoded with column expressions, checked per file with a grouped
aggregate and cut into fields with a higher-order ``transform``. Outputs are
written range-partitioned on (file_id, line_no), so a file larger than any
task is written by several tasks as ordered part files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.functions.hashing import sha256_hex
from flatspark.functions.text import WHITESPACE, has_non_ascii
from flatspark.operators.fixed_width import (
    accepted_lines,
    decoded_lines,
    file_decode_status,
    fixed_width_files,
    join_files,
    rebuild_line,
    rejected_files,
    split_fields,
    with_csv_record,
)
from flatspark.operators.layouts import field_positions, layout_catalog
from flatspark.sources.storage import job_dir, materialize
from flatspark.sources.tables import Landing
from flatspark.sources.text_files import write_lines

CONVERSION_COLUMNS = ["file_id", "line_no", "is_header", "fields", "csv_record"]


@dataclass
class Conversion:
    """A fixed-width conversion: its files, whether each decodes, and the rows of those that do."""

    files: DataFrame
    status: DataFrame
    rows: DataFrame

    def rejected(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return rejected_files(self.files, self.status, keep)


def plan_conversion(
    land: Landing, files_filter: Column | None = None, landed: DataFrame | None = None, store_status: bool = False
) -> Conversion:
    """Conversion of the fixed-width deliveries in ``landed`` (default: all landed files).

    With ``store_status`` the check of every file runs now and once, for jobs
    that use both the rows and the rejected files.
    """
    landed = land.landed_files if landed is None else landed
    landed = landed if files_filter is None else landed.filter(files_filter)
    files = fixed_width_files(landed, layout_catalog(land.layouts))
    status = file_decode_status(land.fw_lines, files)
    if store_status:
        status = materialize(status)
    return Conversion(files, status, accepted_lines(land.fw_lines, files, status))


def write_conversion(rows: DataFrame, rejected: DataFrame, out: str) -> None:
    """One CSV per accepted file (records in line order, CRLF) and the rejected list.

    Both replace the job's earlier output, so a file that is rejected now
    leaves no CSV behind.
    """
    write_lines(
        rows.select("file_id", "line_no", "csv_record"),
        f"{out}/csv",
        order_by=["line_no"],
        value="csv_record",
        partition_by=["file_id"],
        line_sep="\r\n",
    )
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")


def convert_once(
    land: Landing, files_filter: Column | None = None, pseudonymize_personal: bool = False
) -> tuple[DataFrame, Conversion]:
    """Converted rows, stored, and the plan they come from.

    A light pass over the raw lines finds the files that decode. Only their
    lines are then sliced and rendered, once; the ordered writer's sampling,
    its writing and the caller all read the stored result.
    """
    conv = plan_conversion(land, files_filter=files_filter, store_status=True)
    lines = conv.rows
    if pseudonymize_personal:
        hashed = _pseudonymize_fields(F.col("fields"), F.col("names"), F.col("personal"))
        lines = lines.withColumn("fields", F.when(F.col("is_header"), F.col("fields")).otherwise(hashed))
    return materialize(with_csv_record(lines).select(*CONVERSION_COLUMNS)), conv


def line_transcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every line of files whose layout names a supported charset; flag undecodable lines."""
    land = Landing(spark, data_dir)
    files = fixed_width_files(land.landed_files, layout_catalog(land.layouts))
    d = decoded_lines(land.fw_lines, files, shape_checked=False)
    return d.select("file_id", "line_no", "ok", "text", F.col("chars").cast("int").alias("chars"))


def encoding_issue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, undecodable lines, and decodable lines with non-ASCII, tab or no-break space."""
    d = line_transcode(spark, data_dir)
    ok = F.col("ok")
    t = F.col("text")
    return d.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~ok).alias("undecodable"),
        F.count_if(ok & has_non_ascii(t)).alias("non_ascii"),
        F.count_if(ok & F.contains(t, F.lit("\t"))).alias("tabs"),
        F.count_if(ok & F.contains(t, F.lit("\u00a0"))).alias("nbsp"),
    )


def fixed_width_to_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Convert every delivered fixed-width file to UTF-8 CSV under its layout.

    Writes ``<out>/csv/file_id=<id>/`` (records in line order, CRLF, header
    record first when the layout has one) and ``<out>/rejected`` (file_id,
    reason). Returns one row per converted line.
    """
    out = output_dir or job_dir(spark, "fixed_width_to_csv", data_dir)
    rows, conv = convert_once(Landing(spark, data_dir))
    write_conversion(rows, conv.rejected(), out)
    return rows


def fixed_width_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All data lines of convertible files as (file_id, line_no, field_no, field_name, value)."""
    rows = plan_conversion(Landing(spark, data_dir)).rows.filter(~F.col("is_header"))
    z = rows.select("file_id", "line_no", "layout_id", F.posexplode(F.arrays_zip("names", "fields")))
    return z.select(
        "file_id",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("field_no"),
        F.col("col.names").alias("field_name"),
        F.col("col.fields").alias("value"),
    )


def scanned_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """fixed_width_scan values with the layout id and field width, for profiling."""
    rows = plan_conversion(Landing(spark, data_dir)).rows.filter(~F.col("is_header"))
    z = rows.select("layout_id", F.posexplode(F.arrays_zip("names", "fields", "widths")))
    return z.select(
        "layout_id",
        (F.col("pos") + 1).cast("int").alias("field_no"),
        F.col("col.names").alias("field_name"),
        F.col("col.widths").alias("width"),
        F.col("col.fields").alias("value"),
    )


def _header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_conversion(Landing(spark, data_dir)).rows.filter(F.col("is_header"))


def fixed_width_scan_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line 1 of each convertible file with a header, sliced into names like a data line."""
    z = _header_rows(spark, data_dir).select("file_id", F.posexplode("fields"))
    return z.select("file_id", (F.col("pos") + 1).cast("int").alias("field_no"), F.col("col").alias("header_name"))


def header_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose header line does not name the layout's columns, position by position."""
    h = _header_rows(spark, data_dir)
    differing = F.size(F.filter(F.arrays_zip("fields", "names"), lambda p: ~p["fields"].eqNullSafe(p["names"])))
    return h.select("file_id", differing.cast("int").alias("differing_fields")).select(
        "file_id", (F.col("differing_fields") == 0).alias("matches"), "differing_fields"
    )


def fixed_width_round_trip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that re-padding their parsed fields would not reproduce."""
    rows = plan_conversion(Landing(spark, data_dir)).rows.filter(~F.col("is_header"))
    decoded = F.rtrim(F.col("text"))
    rebuilt = F.rtrim(rebuild_line(F.col("fields"), F.col("widths")))
    return rows.select(
        "file_id",
        "line_no",
        F.length(decoded).cast("int").alias("decoded_chars"),
        F.length(rebuilt).cast("int").alias("rebuilt_chars"),
        (decoded != rebuilt).alias("differs"),
    ).filter("differs").drop("differs")


def line_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every suspicious non-header line with its first reason; written with its raw bytes.

    Reasons in order: undecodable, blank, header_copy, short, long (long ignores
    trailing whitespace). Lines pass by unsorted; only suspicious ones are
    compared with each other, to drop those that landed twice.
    """
    land = Landing(spark, data_dir)
    files = fixed_width_files(land.landed_files, layout_catalog(land.layouts))
    d = decoded_lines(land.fw_lines, files, unique=False)
    heads = d.filter(F.col("header_on") & (F.col("line_no") == 1)).select(
        "file_id", F.col("text").alias("header_text")
    ).distinct()
    body = join_files(d.filter(~(F.col("header_on") & (F.col("line_no") == 1))), heads.hint("shuffle_hash"), "left")
    chars = F.col("chars")
    trimmed_chars = F.length(F.rtrim(F.col("text"), F.lit(WHITESPACE)))
    reason = (
        F.when(~F.col("ok"), F.lit("undecodable"))
        .when(chars == 0, F.lit("blank"))
        .when(F.col("header_on") & (F.col("text") == F.col("header_text")), F.lit("header_copy"))
        .when(chars < F.col("total_width"), F.lit("short"))
        .when(trimmed_chars > F.col("total_width"), F.lit("long"))
    )
    q = body.select("file_id", "line_no", "raw", reason.alias("reason"), chars.cast("int").alias("chars")).filter(
        F.col("reason").isNotNull()
    )
    q = materialize(q.distinct())
    out = output_dir or job_dir(spark, "line_quarantine", data_dir)
    q.write.mode("overwrite").parquet(f"{out}/quarantine")
    return q.drop("raw")


def _pseudonymize_fields(fields: Column, names: Column, personal: Column) -> Column:
    return F.transform(
        F.arrays_zip(fields.alias("v"), names.alias("n")),
        lambda p: F.when(F.array_contains(personal, p["n"]) & (p["v"] != F.lit("")), sha256_hex(p["v"])).otherwise(
            p["v"]
        ),
    )


def anonymize_fixed_width(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Convert fixed-width files to CSV with each layout's personal fields hashed.

    Header rows pass unchanged; in data rows each personal field's stripped,
    non-empty value becomes its SHA-256. Only digests reach the written files.
    """
    out = output_dir or job_dir(spark, "anonymize_fixed_width", data_dir)
    rows, conv = convert_once(Landing(spark, data_dir), pseudonymize_personal=True)
    write_conversion(rows, conv.rejected(), out)
    return rows


def conversion_backfill(
    spark: SparkSession,
    data_dir: str,
    from_date: str | None = None,
    to_date: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconvert the fixed-width deliveries of a business-date range (both ends included).

    Writes ``<out>/converted``, partitioned by business_date: a row per
    converted line, and for each rejected file one row that holds only its
    reason. Every date with a delivery in the range is thus replaced as a
    whole, and other dates stay. A missing bound leaves that side open.
    """
    cond = F.lit(True)
    if from_date is not None:
        cond = cond & (F.col("business_date") >= F.to_date(F.lit(from_date)))
    if to_date is not None:
        cond = cond & (F.col("business_date") <= F.to_date(F.lit(to_date)))
    out = output_dir or job_dir(spark, "conversion_backfill", data_dir)
    lines, conv = convert_once(Landing(spark, data_dir), files_filter=cond)
    rows = join_files(lines, conv.files.select("file_id", "business_date")).select("business_date", *CONVERSION_COLUMNS)
    every = rows.unionByName(conv.rejected(keep=("business_date",)), allowMissingColumns=True)
    ordered = every.repartitionByRange("business_date", "file_id", "line_no").sortWithinPartitions(
        "business_date", "file_id", "line_no"
    )
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("business_date").parquet(
        f"{out}/converted"
    )
    return rows


def layout_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every layout with its first reason it cannot be used (null when usable)."""
    c = layout_catalog(Landing(spark, data_dir).layouts)
    return c.select(
        "layout_id",
        "valid",
        "reason",
        F.when(F.col("valid"), F.col("total_width")).cast("int").alias("total_width"),
    )


def layout_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field of every valid layout with its 1-based start, width and end."""
    return field_positions(layout_catalog(Landing(spark, data_dir).layouts))


# Expected-result SQL (DuckDB) for layout_validate over the layouts table.
LAYOUT_VALIDITY_SQL = r"""
WITH c AS (
  SELECT layout_id, column_names, offsets, personal_columns,
    (column_names IS NULL OR offsets IS NULL OR len(column_names) = 0 OR len(offsets) = 0
      OR len(column_names) <> len(offsets)) AS count_bad,
    coalesce(len(list_filter(offsets, lambda o: o IS NULL OR NOT regexp_full_match(trim(o, ' '), '[0-9]+')
      OR coalesce(TRY_CAST(trim(o, ' ') AS INTEGER) <= 0, true))) > 0, true) AS width_bad,
    coalesce(lower(fixed_width_encoding) NOT IN ('windows-1252', 'cp1252', 'utf-8', 'utf8'), true) AS charset_bad,
    coalesce(lower(include_header) NOT IN ('true', 'false'), true) AS flag_bad
  FROM layouts
), r AS (
  SELECT *, CASE WHEN count_bad THEN 'count_mismatch' WHEN width_bad THEN 'bad_width'
    WHEN charset_bad THEN 'unsupported_charset' WHEN flag_bad THEN 'bad_header_flag' END AS reason
  FROM c
)
SELECT layout_id, reason IS NULL AS valid, reason,
  CASE WHEN reason IS NULL THEN CAST(list_sum(list_transform(offsets, lambda o: CAST(trim(o, ' ') AS INTEGER))) AS INTEGER) END
    AS total_width
FROM r
"""

# Expected-result SQL (DuckDB) for layout_positions: fields of valid layouts.
LAYOUT_FIELD_POSITIONS_SQL = r"""
WITH v AS (""" + LAYOUT_VALIDITY_SQL + r"""),
f AS (
  SELECT l.layout_id, i AS field_no, l.column_names[i] AS field_name,
    CAST(trim(l.offsets[i], ' ') AS INTEGER) AS width, l.personal_columns
  FROM layouts l JOIN v USING (layout_id), range(1, len(l.column_names) + 1) t(i)
  WHERE v.valid
), s AS (
  SELECT *, CAST(1 + coalesce(sum(width) OVER (PARTITION BY layout_id ORDER BY field_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS start
  FROM f
)
SELECT layout_id, CAST(field_no AS INTEGER) AS field_no, field_name, start, width,
  CAST(start + width - 1 AS INTEGER) AS "end", coalesce(list_contains(personal_columns, field_name), false) AS personal
FROM s
"""


def sql_chars(chars: str) -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in chars) + ")"


# Windows-1252 code points of bytes 0x80-0x9F in order, -1 where undefined (from Python's codec).
_CP1252_C1_SQL = "[" + ", ".join(
    str(ord(bytes([b]).decode("cp1252"))) if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D) else "-1"
    for b in range(0x80, 0xA0)
) + "]"

# Lines of files whose layout exists and names a supported charset, decoded (text null when not).
DECODED_LINES_SQL = r"""
v AS (""" + LAYOUT_VALIDITY_SQL + r"""),
lay AS (
  SELECT l.layout_id, l.column_names AS names,
    CASE WHEN lower(l.fixed_width_encoding) IN ('windows-1252', 'cp1252') THEN 'windows-1252'
         WHEN lower(l.fixed_width_encoding) IN ('utf-8', 'utf8') THEN 'utf-8' END AS charset,
    coalesce(lower(l.include_header) = 'true', false) AS header_on,
    v.reason IS NULL OR v.reason = 'bad_header_flag' AS convertible,
    CASE WHEN v.reason IS NULL OR v.reason = 'bad_header_flag'
      THEN list_transform(l.offsets, lambda o: CAST(trim(o, ' ') AS INTEGER)) END AS widths
  FROM layouts l JOIN v USING (layout_id)
),
f AS (
  SELECT lf.file_id, lay.* FROM landed_files lf JOIN lay ON lf.layout_id = lay.layout_id
  WHERE lf.file_format = 'fixed_width' AND lay.charset IS NOT NULL
),
u AS (SELECT DISTINCT file_id, line_no, raw FROM fw_lines),
b AS (
  SELECT u.file_id, u.line_no, u.raw, f.* EXCLUDE (file_id),
    list_transform(range(0, octet_length(u.raw)),
      lambda i: CAST(('0x' || substr(hex(u.raw), 2 * i + 1, 2)) AS INTEGER)) AS bytes
  FROM u JOIN f USING (file_id)
),
dec AS (
  SELECT *, CASE
    WHEN charset = 'utf-8' THEN try(decode(raw))
    WHEN list_bool_or(list_transform(bytes, lambda x: x IN (129, 141, 143, 144, 157))) THEN NULL
    ELSE array_to_string(list_transform(bytes, lambda x: chr(CAST(
      CASE WHEN x BETWEEN 128 AND 159 THEN """ + _CP1252_C1_SQL + r"""[x - 127] ELSE x END AS INTEGER))), '')
    END AS text
  FROM b
)"""

# Data and header rows of convertible files, cut into stripped fields.
_CONVERTED_SQL = DECODED_LINES_SQL + r""",
good AS (SELECT file_id FROM dec WHERE convertible GROUP BY file_id HAVING bool_and(text IS NOT NULL)),
rows AS (
  SELECT d.file_id, d.layout_id, d.line_no, d.header_on AND d.line_no = 1 AS is_header, d.names, d.widths, d.text,
    list_transform(range(1, len(d.widths) + 1), lambda i: trim(substring(d.text,
      CAST(1 + coalesce(list_sum(d.widths[1:i - 1]), 0) AS BIGINT), d.widths[i]), """ + sql_chars(WHITESPACE) + r""")) AS fields
  FROM dec d SEMI JOIN good USING (file_id)
)"""

# Expected-result SQL (DuckDB) for line_transcode.
LINE_DECODE_SQL = "WITH " + DECODED_LINES_SQL + r"""
SELECT file_id, line_no, text IS NOT NULL AS ok, text, CAST(length(text) AS INTEGER) AS chars FROM dec
"""

# Expected-result SQL (DuckDB) for encoding_issue_report.
ENCODING_ISSUES_SQL = "WITH " + DECODED_LINES_SQL + r"""
SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE text IS NULL) AS undecodable,
  count(*) FILTER (WHERE regexp_matches(text, '[^\x00-\x7F]')) AS non_ascii,
  count(*) FILTER (WHERE contains(text, chr(9))) AS tabs,
  count(*) FILTER (WHERE contains(text, chr(160))) AS nbsp
FROM dec GROUP BY file_id
"""

# Expected-result SQL (DuckDB) for fixed_width_to_csv.
CONVERTED_ROWS_SQL = "WITH " + _CONVERTED_SQL + r"""
SELECT file_id, line_no, is_header, fields,
  CASE WHEN len(fields) = 1 AND fields[1] = '' THEN '""'
       ELSE array_to_string(list_transform(fields, lambda x: CASE WHEN regexp_matches(x, '[,"\r\n]')
         THEN '"' || replace(x, '"', '""') || '"' ELSE x END), ',') END AS csv_record
FROM rows
"""

# Expected-result SQL (DuckDB) for fixed_width_scan.
FIELD_VALUES_SQL = "WITH " + _CONVERTED_SQL + r"""
SELECT file_id, line_no, CAST(i AS INTEGER) AS field_no, names[i] AS field_name, fields[i] AS value
FROM rows, range(1, len(fields) + 1) t(i) WHERE NOT is_header
"""

# Expected-result SQL (DuckDB) for fixed_width_scan_header.
HEADER_NAMES_SQL = "WITH " + _CONVERTED_SQL + r"""
SELECT file_id, CAST(i AS INTEGER) AS field_no, fields[i] AS header_name
FROM rows, range(1, len(fields) + 1) t(i) WHERE is_header
"""

# Expected-result SQL (DuckDB) for header_mismatch_report.
HEADER_MISMATCH_SQL = "WITH " + _CONVERTED_SQL + r""",
d AS (
  SELECT file_id, CAST(len(list_filter(range(1, len(fields) + 1),
    lambda i: fields[i] IS DISTINCT FROM names[i])) AS INTEGER) AS differing_fields
  FROM rows WHERE is_header
)
SELECT file_id, differing_fields = 0 AS matches, differing_fields FROM d
"""

# Expected-result SQL (DuckDB) for fixed_width_round_trip_check.
ROUND_TRIP_DIFF_SQL = "WITH " + _CONVERTED_SQL + r""",
r AS (
  SELECT file_id, line_no, rtrim(text, ' ') AS decoded,
    rtrim(array_to_string(list_transform(range(1, len(fields) + 1),
      lambda i: rpad(fields[i], CAST(greatest(length(fields[i]), widths[i]) AS INTEGER), ' ')), ''), ' ') AS rebuilt
  FROM rows WHERE NOT is_header
)
SELECT file_id, line_no, CAST(length(decoded) AS INTEGER) AS decoded_chars, CAST(length(rebuilt) AS INTEGER) AS rebuilt_chars
FROM r WHERE decoded <> rebuilt
"""

# Expected-result SQL (DuckDB) for line_quarantine.
QUARANTINED_LINES_SQL = "WITH " + DECODED_LINES_SQL + r""",
c AS (SELECT * FROM dec WHERE convertible),
h AS (SELECT file_id, text AS header_text FROM c WHERE header_on AND line_no = 1),
q AS (
  SELECT c.file_id, c.line_no, CAST(length(c.text) AS INTEGER) AS chars, CASE
    WHEN c.text IS NULL THEN 'undecodable'
    WHEN length(c.text) = 0 THEN 'blank'
    WHEN c.header_on AND c.text = h.header_text THEN 'header_copy'
    WHEN length(c.text) < list_sum(c.widths) THEN 'short'
    WHEN length(rtrim(c.text, """ + sql_chars(WHITESPACE) + r""")) > list_sum(c.widths) THEN 'long'
    END AS reason
  FROM c LEFT JOIN h USING (file_id)
  WHERE NOT (c.header_on AND c.line_no = 1)
)
SELECT file_id, line_no, reason, chars FROM q WHERE reason IS NOT NULL
"""

# Expected-result SQL (DuckDB) for field_profile.
FIELD_PROFILE_SQL = "WITH " + _CONVERTED_SQL + r""",
x AS (
  SELECT layout_id, CAST(i AS INTEGER) AS field_no, names[i] AS field_name, widths[i] AS width, fields[i] AS value
  FROM rows, range(1, len(fields) + 1) t(i) WHERE NOT is_header
)
SELECT layout_id, field_no, field_name, count(*) AS rows, count(*) FILTER (WHERE value = '') AS empty,
  count(DISTINCT value) FILTER (WHERE value <> '') AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_chars,
  count(*) FILTER (WHERE length(value) > width) AS over_width,
  count(*) FILTER (WHERE regexp_matches(value, '[^\x00-\x7F]')) AS non_ascii
FROM x GROUP BY ALL
"""
