"""Lines per business date and source from on-time deliveries, kept as deliveries land.

A delivery is on time when it arrives within 72 hours of its business date's
start. Deliveries are read as a stream in arrival order; each micro-batch adds
its counts to the running totals of the dates that can still take on-time
files. Once the newest arrival is past a date's deadline, that date's totals
are final and move from the state to the closed output; a late delivery for
a closed date is appended there as a late count only. State therefore holds
only open dates, and a replayed batch rewrites exactly its own folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.operators.people import source_name
from flatspark.plans.reports import LATENESS_HOURS, line_counts
from flatspark.sources.storage import job_dir, list_dir, path_exists
from flatspark.sources.tables import Landing
from flatspark.streaming.ingest import _run, landed_stream

KEYS = ["business_date", "source"]
COUNTS = ["on_time_files", "late_files", "on_time_lines"]
_STATE_SCHEMA = "business_date date, source string, on_time_files bigint, late_files bigint, on_time_lines bigint"


def _deadline(bd):
    return F.timestamp_add("HOUR", F.lit(LATENESS_HOURS), bd.cast("timestamp_ntz"))


def _latest_version(spark: SparkSession, folder: str, before: int) -> int | None:
    versions = [
        int(n[1:]) for n in list_dir(spark, folder)
        if n.startswith("v") and n[1:].isdigit() and int(n[1:]) < before and path_exists(spark, f"{folder}/{n}/_SUCCESS")
    ]
    return max(versions) if versions else None


def run_late_file_cutoff_stream(spark: SparkSession, data_dir: str, out: str, files_per_trigger: int | None = None) -> None:
    land = Landing(spark, data_dir)
    counts = line_counts(land)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        files = batch.select(
            "file_id", "business_date", source_name().alias("source"), "received_at"
        ).withColumn("late", F.col("received_at") >= _deadline(F.col("business_date")))
        deltas = files.join(counts, "file_id", "left").groupBy(*KEYS).agg(
            F.count_if(~F.col("late")).alias("on_time_files"),
            F.count_if(F.col("late")).alias("late_files"),
            F.coalesce(F.sum(F.when(~F.col("late"), F.col("lines"))), F.lit(0)).cast("bigint").alias("on_time_lines"),
        )
        prev = _latest_version(s, f"{out}/state", batch_id)
        if prev is None:
            state, mark = s.createDataFrame([], _STATE_SCHEMA), None
        else:
            state = s.read.parquet(f"{out}/state/v{prev:08d}")
            mark = s.read.parquet(f"{out}/watermark/v{prev:08d}").first()[0]
        newest = batch.agg(F.max("received_at")).first()[0]
        mark = max([m for m in (mark, newest) if m is not None], default=None)
        merged = state.unionByName(deltas).groupBy(*KEYS).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])
        closed = F.lit(mark).cast("timestamp_ntz") >= _deadline(F.col("business_date")) if mark else F.lit(False)
        merged = merged.withColumn("_closed", closed)
        merged.filter("_closed").drop("_closed").write.mode("overwrite").parquet(f"{out}/closed/batch={batch_id}")
        merged.filter(~F.col("_closed")).drop("_closed").write.mode("overwrite").parquet(f"{out}/state/v{batch_id:08d}")
        s.createDataFrame([(mark,)], "mark timestamp_ntz").write.mode("overwrite").parquet(f"{out}/watermark/v{batch_id:08d}")

    _run(spark, landed_stream(spark, data_dir, files_per_trigger), process, f"{out}/_checkpoint")


def late_file_cutoff_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stream to the end of what has landed; return closed and open totals combined."""
    out = output_dir or job_dir(spark, "late_file_cutoff", data_dir)
    run_late_file_cutoff_stream(spark, data_dir, out)
    parts = []
    if path_exists(spark, f"{out}/closed"):
        parts.append(spark.read.parquet(f"{out}/closed").drop("batch"))
    last = _latest_version(spark, f"{out}/state", 1 << 62)
    if last is not None:
        parts.append(spark.read.parquet(f"{out}/state/v{last:08d}"))
    if not parts:
        return spark.createDataFrame([], _STATE_SCHEMA)
    allrows = reduce(DataFrame.unionByName, parts)
    return allrows.groupBy(*KEYS).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])
