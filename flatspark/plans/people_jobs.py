"""Jobs over landed people CSV deliveries: scanning, pseudonymizing, writing,
quarantining, merging into current records and delivery comparisons."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flatspark.functions.csv import csv_record
from flatspark.functions.hashing import DEFAULT_PERSONAL_COLUMNS, pseudonymize
from flatspark.operators.ordering import prior_in_group
from flatspark.operators.people import (
    CURRENT_COLUMNS,
    PEOPLE_COLUMNS,
    csv_deliveries,
    current_records,
    file_headers,
    hash_personal,
    header_union,
    malformed,
    people_table,
    record_lines,
    valid_people,
)
from flatspark.sources.storage import job_dir, list_dir, materialize, path_exists, stored
from flatspark.sources.tables import Landing
from flatspark.sources.text_files import write_lines


@dataclass
class PeopleScan:
    files: DataFrame
    headers: DataFrame
    records: DataFrame
    columns: list[str]

    def table(self) -> DataFrame:
        return people_table(self.records, self.columns)


def plan_people(
    land: Landing, files_filter=None, landed: DataFrame | None = None, columns: list[str] | None = None
) -> PeopleScan:
    """People records of the CSV deliveries in ``landed`` (default: all landed files).

    ``columns`` fixes the output columns (for example the union over all
    deliveries when only some are read); by default they are the union of
    the headers of the files read.
    """
    files = csv_deliveries(land.landed_files if landed is None else landed)
    if files_filter is not None:
        files = files.filter(files_filter)
    headers = file_headers(land.person_lines, files)
    columns = header_union(headers, files) if columns is None else list(columns)
    records = record_lines(land.person_lines, files, headers)
    return PeopleScan(files, headers, records, columns)


def person_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All people records as text columns, one per header name over all files."""
    return plan_people(Landing(spark, data_dir)).table()


def write_people_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Pseudonymized records as CSV with a header line in every part file.

    With ``partition_by`` each key value gets its own folder, and only the
    folders of the values written now are replaced.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    (
        w.option("header", True)
        .option("escape", '"')
        .option("lineSep", "\r\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )


def write_counted(df: DataFrame, path: str) -> int:
    """Write records as CSV and return their number, observed during the write itself."""
    obs = Observation("written")
    write_people_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def anonymize_people(df: DataFrame, path: str, columns=DEFAULT_PERSONAL_COLUMNS) -> tuple[int, float]:
    """Hash ``columns`` and write the records to ``path``; return (rows written, seconds)."""
    start = time.perf_counter()
    rows = write_counted(pseudonymize(df, columns), path)
    return rows, time.perf_counter() - start


def anonymize_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pseudonymize first_name, last_name and address of all people records.

    Writes ``<out>/records`` (CSV with header) and ``<out>/report`` (rows,
    seconds). Returns the pseudonymized records with file_id and line_no. Lines
    are parsed and hashed once; the CSV and the caller read the stored result.
    """
    out = output_dir or job_dir(spark, "anonymize_csv", data_dir)
    start = time.perf_counter()
    people = stored(pseudonymize(plan_people(Landing(spark, data_dir)).table()), "pseudonymized-people")
    rows = write_counted(people, f"{out}/records")
    report = spark.createDataFrame([(rows, time.perf_counter() - start)], "rows bigint, seconds double")
    report.coalesce(1).write.mode("overwrite").json(f"{out}/report")
    return people


def csv_sink(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """People records as spreadsheet-style CSV records (comma, minimal quoting, CRLF).

    Writes one UTF-8 CSV of all records, header record first.
    """
    out = output_dir or job_dir(spark, "csv_sink", data_dir)
    table = plan_people(Landing(spark, data_dir)).table()
    values = [F.col(c) if c in table.columns else F.lit(None).cast("string") for c in PEOPLE_COLUMNS]
    # computed once: the range partitioner samples it before the writer reads it
    rec = materialize(table.select("file_id", "line_no", csv_record(*values).alias("csv_record")))
    # the header line sorts first: its (file_id, line_no) key is below every record's
    header = spark.range(1).select(
        F.lit(-1).cast("bigint").alias("file_id"), F.lit(-1).cast("bigint").alias("line_no"),
        F.lit(",".join(PEOPLE_COLUMNS)).alias("csv_record"),
    )
    write_lines(header.unionByName(rec), f"{out}/csv", order_by=["file_id", "line_no"], value="csv_record", line_sep="\r\n")
    return rec


def malformed_csv_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """People lines that do not split into exactly the header's fields, written to a quarantine."""
    out = output_dir or job_dir(spark, "malformed_csv_quarantine", data_dir)
    q = materialize(malformed(plan_people(Landing(spark, data_dir)).records))
    q.write.mode("overwrite").parquet(f"{out}/quarantine")
    return q.drop("line")


def person_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV files whose header differs from the first header of the same source."""
    land = Landing(spark, data_dir)
    files = csv_deliveries(land.landed_files)
    heads = file_headers(land.person_lines, files)
    fh = files.join(heads, "file_id", "left").withColumn(
        "header", F.coalesce("header", F.array().cast("array<string>"))
    )
    ref = fh.groupBy("source").agg(F.min_by("header", F.struct("received_at", "file_id")).alias("ref"))
    j = fh.join(ref, "source")
    added = F.filter("header", lambda c: ~F.array_contains("ref", c))
    missing = F.filter("ref", lambda c: ~F.array_contains("header", c))
    return j.select(
        "file_id", F.col("header").alias("columns"), added.alias("added"), missing.alias("missing")
    ).withColumn("drifted", (F.size("added") > 0) | (F.size("missing") > 0))


def _valid_with_files(scan: PeopleScan, require_updated_at: bool = True) -> DataFrame:
    v = valid_people(scan.table(), require_updated_at)
    return v.join(scan.files, "file_id")


def _current(v: DataFrame) -> DataFrame:
    cur = current_records(hash_personal(v))
    return cur.select("person_id", *CURRENT_COLUMNS, "updated_at", "file_id")


def _snapshot(spark: SparkSession, data_dir: str, files_filter=None) -> DataFrame:
    return _current(_valid_with_files(plan_people(Landing(spark, data_dir), files_filter)))


def merge_current(spark: SparkSession, updates: DataFrame, target: str) -> DataFrame:
    """Merge current records into the versioned target table at ``target``.

    The new version is the newest record per person over the previous version
    and ``updates`` together, so merging the same deliveries again changes
    nothing and an older update never replaces a newer record. Each version is
    written to its own folder; the highest version is current.
    """
    versions = [
        int(n[1:])
        for n in list_dir(spark, target)
        if n.startswith("v") and n[1:].isdigit() and path_exists(spark, f"{target}/{n}/_SUCCESS")
    ]
    cols = ["person_id", *CURRENT_COLUMNS, "updated_at", "file_id", "received_at", "line_no"]
    merged = updates.select(*cols)
    if versions:
        prev = spark.read.parquet(f"{target}/v{max(versions):06d}").select(*cols)
        merged = prev.unionByName(merged)
    new = current_records(merged).select(*cols)
    path = f"{target}/v{(max(versions) if versions else 0) + 1:06d}"
    new.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def person_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge all people deliveries into one pseudonymized current record per person.

    Only digests of first_name, last_name and address are stored in the target.
    """
    scan = plan_people(Landing(spark, data_dir))
    v = hash_personal(_valid_with_files(scan))
    updates = current_records(v)
    tgt = target or job_dir(spark, "person_upsert", data_dir)
    cur = merge_current(spark, updates, tgt)
    return cur.select("person_id", *CURRENT_COLUMNS, "updated_at", "file_id")


DEFAULT_AS_OF = "2026-04-01 00:00:00"


def person_snapshot_asof(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each person's pseudonymized current record as known at ``as_of``."""
    cutoff = F.to_timestamp_ntz(F.lit(as_of))
    return _snapshot(spark, data_dir, F.col("received_at") <= cutoff)


def person_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct record line: copies and the first arrival."""
    land = Landing(spark, data_dir)
    files = csv_deliveries(land.landed_files)
    lines = land.person_lines.filter(F.col("line_no") > 1).join(files, "file_id")
    g = lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("received_at", "file_id", "line_no")).alias("f")
    )
    return g.select("line", "copies", F.col("f.file_id").alias("first_file_id"), F.col("f.line_no").alias("first_line_no"))


def late_person_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records older than an update of the same person received in an earlier file.

    Records are first reduced to one row per (person, file); the running
    maximum over earlier files is then computed piecewise, so a person
    delivered in very many files is spread over many tasks.
    """
    v = _valid_with_files(plan_people(Landing(spark, data_dir)))
    per_file = v.groupBy("person_id", "file_id", "received_at").agg(F.max("updated_at").alias("file_max"))
    seen = prior_in_group(
        per_file, ["person_id"], ["received_at", "file_id"], "file_max", kind="max", name="newest_seen"
    ).select("person_id", "file_id", "newest_seen")
    j = v.join(seen, ["person_id", "file_id"])
    return j.filter(F.col("updated_at") < F.col("newest_seen")).select(
        "file_id", "line_no", "person_id", "updated_at", "newest_seen"
    )


def person_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons added, removed or changed in each delivery against the previous one of its source."""
    scan = plan_people(Landing(spark, data_dir))
    v = _valid_with_files(scan)
    key = F.struct("updated_at", "line_no", *CURRENT_COLUMNS)
    per_file = v.groupBy("file_id", "person_id").agg(F.max(key).alias("r"))
    per_file = per_file.select("file_id", "person_id", *[F.col(f"r.{c}").alias(c) for c in CURRENT_COLUMNS])
    chain = prior_in_group(
        scan.files.select("source", "received_at", "file_id"), ["source"], ["received_at", "file_id"], "file_id",
        kind="last", name="prev_file_id",
    ).select("file_id", "prev_file_id").filter(F.col("prev_file_id").isNotNull())
    cur = per_file.join(chain, "file_id")
    prev = per_file.select(
        F.col("file_id").alias("prev_file_id"), "person_id", *[F.col(c).alias(f"p_{c}") for c in CURRENT_COLUMNS]
    )
    prev = prev.join(chain, "prev_file_id")
    same = F.lit(True)
    for c in CURRENT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"p_{c}"))
    in_cur = F.col("cur_mark").isNotNull()
    in_prev = F.col("prev_mark").isNotNull()
    j = cur.withColumn("cur_mark", F.lit(1)).join(
        prev.withColumn("prev_mark", F.lit(1)), ["file_id", "prev_file_id", "person_id"], "full"
    )
    change = F.when(in_cur & ~in_prev, F.lit("added")).when(~in_cur & in_prev, F.lit("removed")).when(~same, F.lit("changed"))
    return j.select("file_id", "person_id", change.alias("change")).filter(F.col("change").isNotNull())


def person_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per people column: records of files having it, filled values, distinct values, longest value."""
    scan = plan_people(Landing(spark, data_dir))
    recs = scan.records.select("header", "values")
    cells = recs.select(F.posexplode("header").alias("pos", "column_name"), "values").select(
        "column_name", F.get("values", F.col("pos")).alias("v")
    )
    return cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("v").alias("non_null"),
        F.count_distinct("v").alias("distinct_values"),
        F.max(F.length("v")).cast("int").alias("max_chars"),
    )


def review_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of pseudonymized records; each is kept with probability ``fraction``.

    The draw hashes (seed, file_id, line_no), so the same seed picks the same
    records whatever the partitioning.
    """
    t = pseudonymize(plan_people(Landing(spark, data_dir)).table())
    u = F.xxhash64(F.lit(seed), F.lit("review"), "file_id", "line_no").bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    return t.filter(u < F.lit(fraction)).select("file_id", "line_no", "first_name", "last_name", "address", "email", "status")


# Expected-result SQL (DuckDB) for person_dedup.
DISTINCT_PERSON_LINES_SQL = r"""
WITH d AS (
  SELECT pl.line, lf.received_at, pl.file_id, pl.line_no
  FROM person_lines pl JOIN landed_files lf USING (file_id)
  WHERE pl.line_no > 1 AND lf.file_format = 'csv'
), g AS (
  SELECT line, count(*) AS copies, min({'r': received_at, 'f': file_id, 'l': line_no}) AS m FROM d GROUP BY line
)
SELECT line, copies, m.f AS first_file_id, m.l AS first_line_no FROM g
"""
