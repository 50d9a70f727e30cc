"""People CSV records: files, headers, quote-aware field splitting and person merges.

A people delivery is a set of ``person_lines`` rows. Line 1 is the file's
header; every later line is one record (a quoted value broken across two
lines stays broken). Fields are split with the quote-aware expressions in
:mod:`flatspark.functions.csv` and mapped to columns by the file's own header,
so deliveries whose headers differ still land in one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatspark.functions.csv import has_unclosed_quote, with_csv_values
from flatspark.functions.hashing import DEFAULT_PERSONAL_COLUMNS, sha256_hex
from flatspark.sources.tables import spread

# Columns of the people CSV deliveries, in file order; later deliveries add consent_flag.
PEOPLE_COLUMNS = (
    "person_id", "first_name", "last_name", "address", "email", "phone", "birth_date",
    "region_code", "signup_ts", "balance", "status", "updated_at", "consent_flag",
)

# Columns of a person's current record.
CURRENT_COLUMNS = (
    "first_name", "last_name", "address", "email", "phone", "birth_date", "region_code", "status",
)

FILE_COLUMNS = ("file_id", "source", "business_date", "received_at")


def source_name(c: Column | str = "source_system") -> Column:
    """Producing system normalized: trimmed and lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def csv_deliveries(landed_files: DataFrame) -> DataFrame:
    """CSV deliveries: file_id, source, business_date, received_at."""
    return landed_files.filter(F.col("file_format") == "csv").select(
        "file_id", source_name().alias("source"), "business_date", "received_at"
    )


def file_headers(person_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Line 1 of every CSV delivery split at commas: file_id, header."""
    heads = person_lines.filter(F.col("line_no") == 1).select("file_id", F.split("line", ",", -1).alias("header"))
    return heads.join(files.select("file_id"), "file_id", "left_semi")


def header_union(headers: DataFrame, files: DataFrame) -> list[str]:
    """The known people columns, whether or not a file has them, then all other header
    names in order of first appearance. Only the distinct names reach the driver."""
    names = (
        headers.join(files.select("file_id", "received_at"), "file_id")
        .select("received_at", "file_id", F.posexplode("header").alias("pos", "name"))
        .groupBy("name")
        .agg(F.min(F.struct("received_at", "file_id", "pos")).alias("first"))
        .collect()
    )
    seen = {r["name"]: tuple(r["first"]) for r in names}
    extra = sorted((n for n in seen if n not in PEOPLE_COLUMNS), key=lambda n: seen[n])
    return [*PEOPLE_COLUMNS, *extra]


def record_lines(person_lines: DataFrame, files: DataFrame, headers: DataFrame) -> DataFrame:
    """Every line after line 1 of each CSV delivery, tokenized, with its file's header.

    Columns: file_id, line_no, line, tokens, values, header.
    """
    recs = spread(person_lines.filter(F.col("line_no") > 1)).join(files.select("file_id"), "file_id", "left_semi")
    recs = recs.join(headers, "file_id", "left").select("file_id", "line_no", "line", "header")
    return with_csv_values(recs, "line", keep_tokens=True)


def value_of(name: str) -> Column:
    """The record's value for header column ``name``; null when the file lacks it or
    the record is too short."""
    pos = F.array_position(F.coalesce(F.col("header"), F.array().cast("array<string>")), F.lit(name))
    return F.when(pos > 0, F.get(F.col("values"), (pos - 1).cast("int")))


def people_table(records: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """file_id, line_no and one text column per name in ``columns``."""
    return records.select("file_id", "line_no", *[value_of(c).alias(c) for c in columns])



def malformed(records: DataFrame) -> DataFrame:
    """Lines that do not split into exactly the header's fields, with the first reason."""
    fields = F.size("tokens")
    header_fields = F.size(F.coalesce(F.col("header"), F.array().cast("array<string>")))
    reason = (
        F.when(has_unclosed_quote(F.col("tokens")), F.lit("unclosed_quote"))
        .when(fields < header_fields, F.lit("too_few"))
        .when(fields > header_fields, F.lit("too_many"))
    )
    return records.select(
        "file_id",
        "line_no",
        "line",
        reason.alias("reason"),
        fields.cast("int").alias("fields"),
        header_fields.cast("int").alias("header_fields"),
    ).filter(F.col("reason").isNotNull())


UPDATED_AT_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def valid_people(people: DataFrame, require_updated_at: bool = True) -> DataFrame:
    """Records with an all-digit person_id (as bigint) and, by default, a well-formed
    updated_at (as timestamp); other records are skipped."""
    pid_ok = F.col("person_id").rlike("^[0-9]+$")
    pid = F.col("person_id").try_cast("decimal(38,0)").try_cast("bigint")
    ts = F.when(F.col("updated_at").rlike(UPDATED_AT_FORM), F.col("updated_at").try_cast("timestamp_ntz"))
    out = people.filter(pid_ok).withColumn("person_id", pid).withColumn("updated_at", ts)
    out = out.filter(F.col("person_id").isNotNull())
    if require_updated_at:
        out = out.filter(F.col("updated_at").isNotNull())
    return out


def hash_personal(df: DataFrame, columns=DEFAULT_PERSONAL_COLUMNS) -> DataFrame:
    return df.withColumns({c: sha256_hex(c) for c in columns if c in df.columns})


def current_records(records: DataFrame) -> DataFrame:
    """One current record per person: greatest updated_at, then later file
    (received_at, file_id), then greater line_no.

    Expects person_id, updated_at, received_at, file_id, line_no and the
    CURRENT_COLUMNS. A grouped max over a struct keeps the newest record; it is
    pre-aggregated on the map side, so a person delivered very often costs no
    more than one row per task before the shuffle.
    """
    key = F.struct("updated_at", "received_at", "file_id", "line_no", *CURRENT_COLUMNS)
    best = records.groupBy("person_id").agg(F.max(key).alias("r"))
    return best.select(
        "person_id",
        *[F.col(f"r.{c}").alias(c) for c in CURRENT_COLUMNS],
        F.col("r.updated_at").alias("updated_at"),
        F.col("r.file_id").alias("file_id"),
        F.col("r.received_at").alias("received_at"),
        F.col("r.line_no").alias("line_no"),
    )
