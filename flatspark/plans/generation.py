"""Synthetic data: the ten-field round trip and a stand-in people table.

Every value is a hash draw of (seed, field, record number), so equal seeds
and counts give equal rows at any partitioning. Records are produced in
chunks of 10,000: one row per chunk is exploded into its records after a
shuffle over all cores, so a request for billions of records spreads over the
cluster instead of one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatspark.functions.csv import csv_record_from_array, with_csv_values
from flatspark.functions.generators import exact_share, gen_address, gen_int, gen_letters, gen_name, gen_phone, gen_word, scattered
from flatspark.functions.text import computed_once, pad_right, strip_ws, timestamp_text
from flatspark.layout import Layout
from flatspark.operators.budget import session_setting
from flatspark.operators.fixed_width import split_fields
from flatspark.operators.people import PEOPLE_COLUMNS
from flatspark.operators.requests import run_together
from flatspark.plans.people_jobs import person_csv_scan
from flatspark.sources.storage import run_dir, stored
from flatspark.sources.tables import Landing
from flatspark.sources.text_files import read_split_lines, write_lines

# The ten-field layout of generated records.
TEN_FIELD_LAYOUT = Layout(
    ("f1", "f2", "f3", "f4", "f5", "f6", "f7", "f8", "f9", "f10"),
    (5, 12, 3, 2, 13, 7, 10, 13, 20, 13),
    "windows-1252",
    True,
)
FIELDS = TEN_FIELD_LAYOUT.names
CHUNK = 10_000

# The JVM interprets methods of more bytes than this instead of compiling them, which makes a record take three times as long.
METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")


def record_numbers(requests: DataFrame, n: Column, chunk: int = CHUNK) -> DataFrame:
    """One row per (request row, record_no) for record_no in [0, n); each partition holds one range of them."""
    r = requests.withColumn("_n", n).filter(F.col("_n") > 0)
    chunks = r.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk).cast("bigint"))))
    # An explicit partition count: adaptive execution would merge this tiny
    # shuffle (one row per chunk) into a single task and generate serially.
    spark = requests.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    chunks = chunks.repartitionByRange(parts, *[c for c in ("request_id",) if c in r.columns], "_chunk")
    lo = F.col("_chunk") * chunk
    hi = F.least(F.col("_n"), lo + chunk) - 1
    return chunks.withColumn("record_no", F.explode(F.sequence(lo, hi))).drop("_chunk", "_n")


def ten_field_values(seed: Column, i: Column) -> list[Column]:
    """f1..f10 of record ``i`` for ``seed``."""
    return [
        gen_int(seed, "f1", i, 10000, 99999).cast("string"),
        gen_word(seed, "f2", i, 12),
        gen_int(seed, "f3", i, 100, 999).cast("string"),
        gen_letters(seed, "f4", i, 2),
        F.substring(F.replace(gen_address(seed, "f5", i), F.lit("\n"), F.lit(" ")), 1, 13),
        gen_int(seed, "f6", i, 1000000, 9999999).cast("string"),
        F.substring(gen_phone(seed, "f7", i), 1, 10),
        gen_word(seed, "f8", i, 10),
        F.substring(F.replace(gen_address(seed, "f9", i), F.lit("\n"), F.lit(" ")), 1, 20),
        gen_word(seed, "f10", i, 13),
    ]


def generate_records(requests: DataFrame) -> DataFrame:
    """request_id, record_no and f1..f10 for every generation request."""
    seed = F.coalesce(F.col("seed"), F.lit(0)).cast("bigint")
    r = requests.select("request_id", seed.alias("seed"), "num_records")
    recs = record_numbers(r, F.col("num_records"))
    vals = ten_field_values(F.col("seed"), F.col("record_no"))
    return recs.select("request_id", "record_no", *[v.alias(n) for v, n in zip(vals, FIELDS)])


def write_generated(records: DataFrame, out: str) -> None:
    """Each request's fixed-width file (header line first) under ``out/fixed_width``."""
    line = F.concat(*[pad_right(F.col(n), w) for n, w in zip(FIELDS, TEN_FIELD_LAYOUT.widths)])
    write_lines(
        records.select("request_id", "record_no", line.alias("line")),
        f"{out}/fixed_width",
        order_by=["record_no"],
        value="line",
        partition_by=["request_id"],
        charset=TEN_FIELD_LAYOUT.encoding,
        header=TEN_FIELD_LAYOUT.header_line(),
        dynamic_overwrite=True,  # other requests' files stay
        placed=True,
    )


def _ordered_lines(spark: SparkSession, path: str, wanted: DataFrame, per_file_header: bool) -> DataFrame:
    """Lines of the ``wanted`` requests in a request-partitioned output, with their position within the request.

    Part files of one request are taken in name order; per-file headers are dropped.
    """
    lines, splits = read_split_lines(spark, path)
    request = F.regexp_extract("file_path", r"request_id=(-?[0-9]+)", 1).cast("bigint")
    heads = ((F.col("block_start") == 0) & F.lit(per_file_header)).cast("int")
    splits = splits.withColumns({"request_id": request, "heads": heads})
    splits = splits.join(wanted.withColumn("wanted", F.lit(True)), "request_id", "left")
    part = F.regexp_extract("file_path", r"part-(\d+)", 1).cast("bigint")
    before = Window.partitionBy("request_id").orderBy(part, "file_path", "block_start").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.col("n") - F.col("heads")).over(before), F.lit(0)) - F.col("heads")
    splits = stored(splits.withColumn("offset", offset), "split-offsets")
    lines = lines.join(splits, ["file_path", "block_start"], "left")
    changed = F.raise_error(F.lit("input splits changed between planning and reading")).cast("bigint")
    lines = lines.withColumn("place", F.coalesce("first_rid", changed) * -1 + F.col("rid") + 1)
    return lines.where(F.col("wanted") & (F.col("place") > F.col("heads"))).select(
        "request_id", (F.col("offset") + F.col("place")).alias("pos"), "value"
    )


def generate_round_trip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """For each generation request: make N records, write them fixed-width with a header,
    convert that file to CSV, and return the records as read back from the CSV.

    All requests run as one job. If it fails, ever smaller parts of them do, so
    the one at fault stops no other and only its rows are missing.
    """
    reqs = Landing(spark, data_dir).run_requests.filter(F.col("job_name") == "generate_round_trip")
    out = output_dir or run_dir(spark, "generate_round_trip")
    back: list[DataFrame] = []
    batches = list(run_together(reqs, lambda part: back.append(round_trip(spark, part, out))))
    if batches and not back:
        raise RuntimeError(f"no request could be run: {batches[0].error}")
    return reduce(DataFrame.union, back) if back else round_trip(spark, reqs, out)


def round_trip(spark: SparkSession, requests: DataFrame, out: str) -> DataFrame:
    """Both files of each request under ``out`` and the records read back; other requests' files stay."""
    with session_setting(spark, *METHOD_LIMIT):
        write_generated(generate_records(requests), out)
    wanted = requests.select("request_id").distinct()

    fw = _ordered_lines(spark, f"{out}/fixed_width", wanted, per_file_header=True)
    lay = TEN_FIELD_LAYOUT
    header = requests.where("num_records > 0").select("request_id").distinct().select(
        "request_id", F.lit(0).cast("bigint").alias("pos"), F.lit(lay.header_line()).alias("value")
    )
    # Lines are put in order before they are converted: the range partitioner reads its input twice.
    lines = header.union(fw).repartitionByRange("request_id", "pos")
    text = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    fields = split_fields(text, F.lit(list(lay.starts)), F.lit(list(lay.widths)))
    body = lines.select("request_id", "pos", computed_once(fields, csv_record_from_array).alias("value"))
    write_lines(
        body, f"{out}/csv", order_by=["pos"], partition_by=["request_id"], line_sep="\r\n", dynamic_overwrite=True, placed=True
    )

    back = _ordered_lines(spark, f"{out}/csv", wanted, per_file_header=False).filter(F.col("pos") > 1)
    back = with_csv_values(back, "value")
    return back.select(
        "request_id",
        (F.col("pos") - 2).alias("record_no"),
        *[strip_ws(F.coalesce(F.get("values", i), F.lit(""))).alias(n) for i, n in enumerate(FIELDS)],
    )


def synthetic_people(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """A reproducible stand-in people table with the CSV's columns.

    Each column's null share follows its share in the delivered records
    (exactly, up to rounding), scattered over the table like the ids, and by default as many rows are made as were
    delivered. Values have realistic shapes and contain no real data.
    """
    scan = person_csv_scan(spark, data_dir)
    cols = [c for c in PEOPLE_COLUMNS]
    stats = scan.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(c).alias(c) if c in scan.columns else F.lit(0).alias(c) for c in cols],
    ).first()
    total = stats["_rows"]
    rows = n if n is not None else total
    share = {c: (1 - stats[c] / total) if total else 0.0 for c in cols}
    s = F.lit(seed).cast("bigint")
    base = record_numbers(spark.range(1).select(F.lit(1).alias("request_id")), F.lit(rows)).drop("request_id")
    i = F.col("record_no")
    first = gen_name(s, "first", i)
    last = gen_name(s, "last", i)
    day0 = F.to_date(F.lit("1900-01-01"))
    ts0 = F.to_timestamp_ntz(F.lit("2015-01-01 00:00:00"))
    values = {
        "person_id": (scattered(s, i, rows) + 1).cast("string"),
        "first_name": first,
        "last_name": last,
        "address": F.concat(
            gen_int(s, "addr:no", i, 1, 9999).cast("string"), F.lit(" "), F.initcap(gen_word(s, "addr:st", i, 10)),
            F.lit(" St, "), F.initcap(gen_word(s, "addr:city", i, 10)),
        ),
        "email": F.concat(F.lower(first), F.lit("."), F.lower(last), F.lit("@example.test")),
        "phone": gen_phone(s, "phone", i),
        "birth_date": F.date_format(F.date_add(day0, gen_int(s, "birth", i, 0, 46000).cast("int")), "yyyy-MM-dd"),
        "region_code": F.concat(F.lit("R"), F.lpad(gen_int(s, "region", i, 0, 999).cast("string"), 3, "0")),
        "signup_ts": timestamp_text(F.timestamp_add("SECOND", gen_int(s, "signup", i, 0, 300_000_000), ts0)),
        "balance": (gen_int(s, "balance", i, -500_000, 500_000) / F.lit(100)).cast("decimal(12,2)").cast("string"),
        "status": F.element_at(F.array(*[F.lit(x) for x in ("active", "inactive", "closed")]),
                               (gen_int(s, "status", i, 0, 2) + 1).cast("int")),
        "updated_at": timestamp_text(F.timestamp_add("SECOND", gen_int(s, "updated", i, 340_000_000, 360_000_000), ts0)),
        "consent_flag": F.element_at(F.array(F.lit("y"), F.lit("n")), (gen_int(s, "consent", i, 0, 1) + 1).cast("int")),
    }
    out = []
    for k, c in enumerate(cols):
        nulls = int(round(share[c] * rows))
        is_null = exact_share(i, rows, nulls, k, seed)
        out.append(F.when(~is_null, values[c]).alias(c))
    return base.select(*out)
