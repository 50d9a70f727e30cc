"""Jobs that mend damaged deliveries: values that pushed later fields aside, records broken over lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.functions.csv import csv_record_from_array, csv_tokens, has_unclosed_quote, with_csv_values
from flatspark.functions.text import WHITESPACE, computed_once, strip_ws
from flatspark.operators.fixed_width import decoded_lines, fixed_width_files
from flatspark.operators.layouts import layout_catalog
from flatspark.operators.ordering import prior_in_group
from flatspark.operators.people import csv_deliveries
from flatspark.plans.fixed_width_jobs import DECODED_LINES_SQL, sql_chars
from flatspark.sources.storage import job_dir, materialize, stored
from flatspark.sources.tables import Landing
from flatspark.sources.text_files import write_lines

# Kinds of characters that tell one field's values from another's.
KINDS = {"digit": "[0-9]", "upper": r"\p{Lu}", "lower": r"\p{Ll}", "space": " "}


def value_form(value: Column) -> Column:
    """Kinds of a value's first character and of its last one before the padding; '' if it is all padding."""
    kind = lambda c: F.coalesce(*[F.when(c.rlike(p), F.lit(k)) for k, p in KINDS.items()], F.lit("other"))
    filled = F.rtrim(value)
    return F.when(filled == "", F.lit("")).otherwise(F.concat_ws("-", kind(F.substring(value, 1, 1)), kind(F.substring(filled, -1, 1))))


def cut_fields_at(text: Column, starts: Column, widths: Column, wide: Column | None = None, excess: Column | None = None) -> Column:
    """Unstripped fields of a line; from the ``wide``-th (from 1), ``excess`` characters wider, all later ones move on."""
    def field(t: Column, p: Column, i: Column) -> Column:
        if wide is None:
            return F.substring(t, p["s"], p["w"])
        moved = F.when(i + 1 > wide, excess).otherwise(F.lit(0))
        return F.substring(t, p["s"] + moved, p["w"] + F.when(i + 1 == wide, excess).otherwise(F.lit(0)))

    places = F.arrays_zip(starts.alias("s"), widths.alias("w"))
    return computed_once(text, lambda t: F.transform(places, lambda p, i: field(t, p, i)))


def _numbered_forms(fields: Column) -> Column:
    return F.transform(fields, lambda v, i: F.concat_ws(":", i + 1, value_form(v)))


def repair_shifted(lines: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Too long lines that don't read as their layout's lines do: ``file_id, line_no, raw, excess, field_no, fields``.

    ``lines`` has those columns' sources: ``file_id, line_no, raw, text,
    layout_id, starts, widths, total_width``. What values look like in a field is
    learned from lines of the right length, where a form counts if
    ``least_share`` of them have it. A line is repaired if exactly one field,
    taken as wider by the line's excess, makes every field look right.
    ``field_no`` and ``fields`` are null otherwise.
    """
    lines = lines.withColumn("excess", (F.length("text") - F.col("total_width")).cast("int")).where("excess >= 0")
    starts, widths, text = F.col("starts"), F.col("widths"), F.col("text")
    right = lines.where("excess = 0").select("layout_id", F.explode(_numbered_forms(cut_fields_at(text, starts, widths))).alias("form"))
    seen = right.groupBy("layout_id", "form").agg(F.count(F.lit(1)).alias("n"))
    # Every line has one form in its first field, so their counts add up to the lines.
    total = seen.where(F.startswith("form", F.lit("1:"))).groupBy("layout_id").agg(F.sum("n").alias("lines"))
    usual = seen.join(total, "layout_id").where(F.col("n") >= F.col("lines") * least_share)
    usual = usual.groupBy("layout_id").agg(F.collect_set("form").alias("usual"))
    long = lines.where("excess > 0").join(usual, "layout_id", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<string>")))
    fits = lambda fields: F.size(F.array_except(_numbered_forms(fields), F.col("usual"))) == 0
    long = long.where(~fits(cut_fields_at(text, starts, widths)))
    cut = lambda k: cut_fields_at(text, starts, widths, k, F.col("excess"))
    wider = F.when(F.size(widths) > 1, F.filter(F.sequence(F.lit(1), F.size(widths) - 1), lambda k: fits(cut(k))))
    found = long.withColumn("_wider", wider).withColumn("field_no", F.when(F.size("_wider") == 1, F.get("_wider", F.lit(0))).cast("int"))
    fields = F.when(F.col("field_no").isNotNull(), F.transform(cut(F.col("field_no")), strip_ws))
    return found.select("file_id", "line_no", "raw", "excess", "field_no", fields.alias("fields"))


def fixed_width_shift_repair(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lines in which an over-wide value pushed the later fields aside, that field, and all values as they were meant.

    Lines that could not be repaired are written to ``<out>/quarantine`` with
    their raw bytes.
    """
    land = Landing(spark, data_dir)
    catalog = layout_catalog(land.layouts).where("valid")
    lines = decoded_lines(land.fw_lines, fixed_width_files(land.landed_files, catalog))
    found = materialize(repair_shifted(lines.where("ok AND NOT (header_on AND line_no = 1)")))
    out = output_dir or job_dir(spark, "fixed_width_shift_repair", data_dir)
    found.where("field_no IS NULL").select("file_id", "line_no", "excess", "raw").write.mode("overwrite").parquet(f"{out}/quarantine")
    return found.drop("raw")


_QUOTED = r'"[^"\\]*+(?:(?:""|\\"?+)[^"\\]*+)*+'
# A field of joined lines: quoted to its closing quote, quoted to the end if none follows, or plain.
_FIELD = rf'(?>{_QUOTED}"[^,\n]*+|"[\s\S]*(?=\n\z)|[^,\n]*+)'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)\n"


def join_broken_records(lines: DataFrame) -> DataFrame:
    """CSV lines, ``file_id, line_no, line``, as records: ``file_id, line_no, last_line_no, record``.

    A quoted value still open at the end of a line goes on in the next. A line
    that starts with digits and a comma begins a new record whatever was open.
    Only the stretches between two such lines in which something is left open
    are put together; all other lines are records as they stand.
    """
    begins = F.when(F.col("line").rlike("^[0-9]+,"), F.col("line_no"))
    placed = prior_in_group(lines.withColumn("begins", begins), ["file_id"], ["line_no"], "begins", kind="max", name="earlier")
    placed = stored(placed.select(
        "file_id", "line_no", "line", F.coalesce("begins", "earlier", F.lit(0)).alias("stretch"),
        has_unclosed_quote(csv_tokens(F.col("line"))).alias("left_open"),
    ), "record-stretches")
    key = ["file_id", "stretch"]
    torn = placed.where("left_open").select(*key).distinct()
    whole = placed.join(torn, key, "left_anti").select("file_id", "line_no", F.col("line_no").alias("last_line_no"), F.col("line").alias("record"))
    gathered = placed.join(torn, key, "left_semi").groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    text = F.concat(F.array_join("lines.line", "\n"), F.lit("\n"))
    records = gathered.select("file_id", "lines", F.regexp_extract_all(text, F.lit(_RECORD), 1).alias("records"))
    taken = F.transform("records", lambda r: F.regexp_count(r, F.lit("\n")) + 1)
    records = records.withColumn("taken", taken).select("*", F.posexplode("records").alias("pos", "record"))
    first = F.aggregate(F.slice("taken", 1, F.col("pos")), F.lit(0), lambda a, n: a + n)
    line = lambda at: F.get("lines", at)["line_no"]
    return whole.union(records.select(
        "file_id", line(first).alias("line_no"), line(first + F.get("taken", F.col("pos")) - 1).alias("last_line_no"), "record"
    ))


def people_broken_record_repair(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """People records with each on one line, so that no half of a broken address escapes pseudonymization.

    Line breaks in values become spaces. Writes one CSV per delivery under
    ``<out>/csv``, its own header first, and records that never close to
    ``<out>/quarantine``; their ``csv_record`` is null.
    """
    land = Landing(spark, data_dir)
    lines = land.person_lines.join(csv_deliveries(land.landed_files).select("file_id"), "file_id", "left_semi")
    records = with_csv_values(join_broken_records(lines.where("line_no > 1")), "record", keep_tokens=True)
    values = F.transform("values", lambda v: F.regexp_replace(v, "\r\n|\n|\r", " "))
    record = F.when(~has_unclosed_quote(F.col("tokens")), csv_record_from_array(values))
    found = materialize(records.select("file_id", "line_no", "last_line_no", record.alias("csv_record"), "record"))
    out = output_dir or job_dir(spark, "people_broken_record_repair", data_dir)
    found.where("csv_record IS NULL").drop("csv_record").write.mode("overwrite").parquet(f"{out}/quarantine")
    headers = lines.where("line_no = 1").select("file_id", "line_no", F.col("line").alias("csv_record"))
    every = headers.union(found.where("csv_record IS NOT NULL").select("file_id", "line_no", "csv_record"))
    write_lines(every, f"{out}/csv", order_by=["line_no"], value="csv_record", partition_by=["file_id"], line_sep="\r\n")
    return found.drop("record")


# Expected-result SQL (DuckDB) for fixed_width_shift_repair.
SHIFTED_LINES_SQL = "WITH " + DECODED_LINES_SQL + r""",
d AS (
  SELECT dec.*, length(text) - list_sum(widths) AS excess FROM dec JOIN v USING (layout_id)
  WHERE v.reason IS NULL AND text IS NOT NULL AND NOT (header_on AND line_no = 1)
),
cut AS (
  SELECT file_id, line_no, layout_id, excess, k, list_transform(range(1, len(widths) + 1), lambda i: substring(text,
    CAST(1 + coalesce(list_sum(widths[1:i - 1]), 0) + CASE WHEN k > 0 AND i > k THEN excess ELSE 0 END AS BIGINT),
    CAST(widths[i] + CASE WHEN i = k THEN excess ELSE 0 END AS BIGINT))) AS fields
  FROM d, range(0, len(widths)) t(k) WHERE excess > 0 OR (excess = 0 AND k = 0)
),
formed AS (
  SELECT *, list_transform(fields, lambda x, i: CASE WHEN rtrim(x, ' ') = '' THEN CAST(i AS VARCHAR) ELSE
    concat_ws(':', i, CASE WHEN regexp_matches(x, '^[0-9]') THEN 'd' WHEN regexp_matches(x, '^\p{Lu}') THEN 'U'
        WHEN regexp_matches(x, '^\p{Ll}') THEN 'l' WHEN x[1] = ' ' THEN 's' ELSE 'o' END,
      CASE WHEN regexp_matches(rtrim(x, ' '), '[0-9]$') THEN 'd' WHEN regexp_matches(rtrim(x, ' '), '\p{Lu}$') THEN 'U'
        WHEN regexp_matches(rtrim(x, ' '), '\p{Ll}$') THEN 'l' ELSE 'o' END) END) AS forms
  FROM cut
),
right_length AS (SELECT layout_id, count(*) AS lines FROM formed WHERE excess = 0 GROUP BY ALL),
seen AS (SELECT layout_id, unnest(forms) AS form FROM formed WHERE excess = 0),
usual AS (
  SELECT layout_id, list(form) AS usual FROM (
    SELECT layout_id, form FROM seen JOIN right_length USING (layout_id) GROUP BY layout_id, form, lines HAVING count(*) * 100 >= lines)
  GROUP BY ALL
),
tried AS (
  SELECT f.*, coalesce(list_has_all(u.usual, f.forms), false) AS fits FROM formed f LEFT JOIN usual u USING (layout_id) WHERE excess > 0
),
found AS (
  SELECT file_id, line_no, CAST(any_value(excess) AS INTEGER) AS excess,
    CASE WHEN count(*) FILTER (WHERE fits) = 1 THEN CAST(max(k) FILTER (WHERE fits) AS INTEGER) END AS field_no
  FROM tried GROUP BY file_id, line_no HAVING NOT bool_or(fits AND k = 0)
)
SELECT found.*, list_transform(t.fields, lambda x: trim(x, """ + sql_chars(WHITESPACE) + r""")) AS fields
FROM found LEFT JOIN tried t ON t.file_id = found.file_id AND t.line_no = found.line_no AND t.k = found.field_no
"""
