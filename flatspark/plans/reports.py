"""Intake reports: deliveries, lines, terminators, field profiles and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatspark.functions.text import has_non_ascii
from flatspark.operators.fixed_width import fixed_width_files, join_files, unique_lines
from flatspark.operators.layouts import layout_catalog
from flatspark.operators.people import source_name
from flatspark.operators.sketches import distinct_estimate
from flatspark.plans.fixed_width_jobs import line_transcode, scanned_values
from flatspark.plans.people_jobs import _valid_with_files, plan_people
from flatspark.sources.tables import Landing

LATENESS_HOURS = 72


def line_counts(land: Landing) -> DataFrame:
    """Lines per file over both line tables, a repeated (file_id, line_no) counted once."""
    fw = land.fw_lines.select("file_id", "line_no")
    csv = land.person_lines.select("file_id", "line_no")
    return fw.unionByName(csv).distinct().groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and data rows of every delivered file."""
    land = Landing(spark, data_dir)
    cat = layout_catalog(land.layouts).select("layout_id", "header_on")
    files = land.landed_files.select("file_id", "file_format", "layout_id").join(cat, "layout_id", "left")
    header = F.when(F.col("file_format") == "csv", F.lit(True)).otherwise(F.coalesce("header_on", F.lit(False)))
    j = files.join(line_counts(land), "file_id", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    data_rows = F.when(F.col("header") & (F.col("lines") > 0), F.col("lines") - 1).otherwise(F.col("lines"))
    return j.withColumn("header", header).select(
        "file_id", "file_format", F.col("lines").cast("bigint"), "header", data_rows.cast("bigint").alias("data_rows")
    )


def _content(land: Landing, files: DataFrame) -> DataFrame:
    fw = unique_lines(land.fw_lines, files, ("raw", "line_end")).select(
        "file_id", "line_no", F.concat(F.col("raw"), F.encode("line_end", "UTF-8")).alias("content")
    )
    csv = join_files(land.person_lines, files, "left_semi").dropDuplicates(["file_id", "line_no"]).select(
        "file_id", "line_no", F.encode("line", "UTF-8").alias("content")
    )
    return fw.unionByName(csv)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries repeating an earlier delivery's path, and whether the content is identical.

    Content is compared line by line with a full outer join on (file, line_no)
    against the first delivery, so the answer is exact.
    """
    land = Landing(spark, data_dir)
    files = land.landed_files.select("file_id", "path", "received_at")
    first = files.groupBy("path").agg(F.min(F.struct("received_at", "file_id")).alias("f"))
    pairs = files.join(first, "path").filter(F.col("file_id") != F.col("f.file_id")).select(
        "file_id", F.col("f.file_id").alias("first_file_id")
    )
    compared = pairs.select(F.explode(F.array("file_id", "first_file_id")).alias("file_id")).distinct()
    content = _content(land, compared)
    mine = join_files(content, pairs).select("file_id", "line_no", F.col("content").alias("a"))
    theirs = content.withColumnRenamed("file_id", "first_file_id").join(pairs, "first_file_id").select(
        "file_id", "line_no", F.col("content").alias("b")
    )
    cmp = mine.join(theirs, ["file_id", "line_no"], "full")
    diffs = cmp.filter(~F.col("a").eqNullSafe(F.col("b"))).groupBy("file_id").agg(F.count(F.lit(1)).alias("d"))
    return pairs.join(diffs, "file_id", "left").select(
        "file_id", "first_file_id", F.col("d").isNull().alias("identical")
    )


def line_ending_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fixed-width file: lines by terminator, and whether terminators are mixed."""
    land = Landing(spark, data_dir)
    fw_files = land.landed_files.filter(F.col("file_format") == "fixed_width").select("file_id")
    lines = unique_lines(land.fw_lines, fw_files, ("line_end",))
    e = F.col("line_end")
    g = lines.groupBy("file_id").agg(
        F.count_if(e == "\n").alias("lf"),
        F.count_if(e == "\r\n").alias("crlf"),
        F.count_if(e == "\r").alias("cr"),
        F.count_if(e == "").alias("none"),
    )
    kinds = (F.col("lf") > 0).cast("int") + (F.col("crlf") > 0).cast("int") + (F.col("cr") > 0).cast("int")
    return g.withColumn("mixed", kinds > 1)


def _late(received: str = "received_at") -> F.Column:
    deadline = F.timestamp_add("HOUR", F.lit(LATENESS_HOURS), F.col("business_date").cast("timestamp_ntz"))
    return F.col(received) >= deadline


def daily_ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business day, source and format: files, lines, late files and last arrival."""
    land = Landing(spark, data_dir)
    files = land.landed_files.select(
        "file_id", "business_date", source_name().alias("source"), "file_format", "received_at"
    )
    j = files.join(line_counts(land), "file_id", "left")
    return j.groupBy("business_date", "source", "file_format").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.count_if(_late()).alias("late_files"),
        F.max("received_at").alias("last_received"),
    )


def late_file_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per business date and source, counting only deliveries within 72 hours.

    The incremental version of this report is
    :func:`flatspark.streaming.late_cutoff.late_file_cutoff_stream`.
    """
    land = Landing(spark, data_dir)
    files = land.landed_files.select("file_id", "business_date", source_name().alias("source"), "received_at")
    files = files.withColumn("late", _late())
    j = files.join(line_counts(land), "file_id", "left")
    return j.groupBy("business_date", "source").agg(
        F.count_if(~F.col("late")).alias("on_time_files"),
        F.count_if(F.col("late")).alias("late_files"),
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("lines"))), F.lit(0)).cast("bigint").alias("on_time_lines"),
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layout field over all data lines: rows, empty, distinct, longest, over-wide, non-ASCII."""
    v = scanned_values(spark, data_dir)
    val = F.col("value")
    return v.groupBy("layout_id", "field_no", "field_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(val == "").alias("empty"),
        F.count_distinct(F.when(val != "", val)).alias("distinct_values"),
        F.max(F.length(val)).cast("int").alias("max_chars"),
        F.count_if(F.length(val) > F.col("width")).alias("over_width"),
        F.count_if(has_non_ascii(val)).alias("non_ascii"),
    )


def field_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-empty values per layout field (HyperLogLog sketch)."""
    v = scanned_values(spark, data_dir).filter(F.col("value") != "")
    return v.groupBy("layout_id", "field_no").agg(distinct_estimate(F.col("value")).alias("approx_distinct"))


def field_top_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty values of every layout field.

    Ties go to the smaller value in code-point order. Spark limits each group
    to ``k`` rows on the map side before the shuffle.
    """
    v = scanned_values(spark, data_dir).filter(F.col("value") != "")
    counts = v.groupBy("layout_id", "field_no", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("layout_id", "field_no").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("layout_id", "field_no", F.col("rank").cast("int"), "value", "count")


def line_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile decoded line length per layout."""
    land = Landing(spark, data_dir)
    files = fixed_width_files(land.landed_files, layout_catalog(land.layouts)).select("file_id", "layout_id")
    d = line_transcode(spark, data_dir).filter("ok").join(files, "file_id")
    q = F.percentile_approx("chars", [0.5, 0.9, 0.99], 10000)
    g = d.groupBy("layout_id").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return g.select(
        "layout_id", "lines", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct persons per source and month of business date, with exact record counts."""
    v = _valid_with_files(plan_people(Landing(spark, data_dir)), require_updated_at=False)
    v = v.withColumn("month", F.trunc("business_date", "month"))
    persons = distinct_estimate(F.col("person_id")).alias("approx_persons")
    return v.groupBy("source", "month").agg(F.count(F.lit(1)).alias("records"), persons)


_LINE_COUNTS_SQL = r"""
lines AS (
  SELECT file_id, count(*) AS lines FROM (
    SELECT DISTINCT file_id, line_no FROM fw_lines
    UNION SELECT DISTINCT file_id, line_no FROM person_lines
  ) GROUP BY file_id
)"""

# Expected-result SQL (DuckDB) for file_row_counts.
FILE_ROW_COUNTS_SQL = r"""
WITH """ + _LINE_COUNTS_SQL + r""",
f AS (
  SELECT lf.file_id, lf.file_format,
    CASE WHEN lf.file_format = 'csv' THEN true ELSE coalesce(lower(l.include_header) = 'true', false) END AS header
  FROM landed_files lf LEFT JOIN layouts l ON lf.layout_id = l.layout_id
)
SELECT f.file_id, f.file_format, coalesce(lines.lines, 0) AS lines, header,
  CASE WHEN header AND coalesce(lines.lines, 0) > 0 THEN lines.lines - 1 ELSE coalesce(lines.lines, 0) END AS data_rows
FROM f LEFT JOIN lines USING (file_id)
"""

# Expected-result SQL (DuckDB) for line_ending_profile.
LINE_TERMINATOR_COUNTS_SQL = r"""
WITH u AS (
  SELECT DISTINCT file_id, line_no, line_end FROM fw_lines
  WHERE file_id IN (SELECT file_id FROM landed_files WHERE file_format = 'fixed_width')
), g AS (
  SELECT file_id,
    count(*) FILTER (WHERE line_end = chr(10)) AS lf,
    count(*) FILTER (WHERE line_end = chr(13) || chr(10)) AS crlf,
    count(*) FILTER (WHERE line_end = chr(13)) AS cr,
    count(*) FILTER (WHERE line_end = '') AS "none"
  FROM u GROUP BY file_id
)
SELECT *, ((lf > 0)::INT + (crlf > 0)::INT + (cr > 0)::INT) > 1 AS mixed FROM g
"""

# Expected-result SQL (DuckDB) for daily_ingest_volume.
DAILY_INGEST_VOLUME_SQL = r"""
WITH """ + _LINE_COUNTS_SQL + r"""
SELECT business_date, lower(trim(source_system)) AS source, file_format, count(*) AS files,
  coalesce(sum(lines.lines), 0) AS lines,
  count(*) FILTER (WHERE received_at >= CAST(business_date AS TIMESTAMP) + INTERVAL 72 HOUR) AS late_files,
  max(received_at) AS last_received
FROM landed_files LEFT JOIN lines USING (file_id)
GROUP BY ALL
"""

# Expected-result SQL (DuckDB) for late_file_cutoff.
ON_TIME_LINES_SQL = r"""
WITH """ + _LINE_COUNTS_SQL + r""",
f AS (
  SELECT file_id, business_date, lower(trim(source_system)) AS source,
    received_at >= CAST(business_date AS TIMESTAMP) + INTERVAL 72 HOUR AS late
  FROM landed_files
)
SELECT business_date, source, count(*) FILTER (WHERE NOT late) AS on_time_files,
  count(*) FILTER (WHERE late) AS late_files,
  coalesce(sum(lines.lines) FILTER (WHERE NOT late), 0) AS on_time_lines
FROM f LEFT JOIN lines USING (file_id)
GROUP BY ALL
"""

# Expected-result SQL (DuckDB) for redelivered_files.
REDELIVERED_FILES_SQL = r"""
WITH f AS (
  SELECT file_id, row_number() OVER w AS rn, first_value(file_id) OVER w AS first_file_id
  FROM landed_files WINDOW w AS (PARTITION BY path ORDER BY received_at, file_id)
), c AS (
  SELECT DISTINCT file_id, line_no, raw || encode(line_end) AS content FROM fw_lines
  UNION ALL SELECT DISTINCT file_id, line_no, encode(line) FROM person_lines
), p AS (SELECT file_id, first_file_id FROM f WHERE rn > 1),
a AS (SELECT p.file_id, c.line_no, c.content FROM p JOIN c ON c.file_id = p.file_id),
b AS (SELECT p.file_id, c.line_no, c.content FROM p JOIN c ON c.file_id = p.first_file_id),
d AS (
  SELECT DISTINCT coalesce(a.file_id, b.file_id) AS file_id
  FROM a FULL JOIN b ON a.file_id = b.file_id AND a.line_no = b.line_no
  WHERE a.content IS DISTINCT FROM b.content
)
SELECT p.file_id, p.first_file_id, p.file_id NOT IN (SELECT file_id FROM d) AS identical FROM p
"""
