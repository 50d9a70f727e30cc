"""Streaming intake of deliveries as they land.

``landed_files`` is read with Structured Streaming; each micro-batch of
deliveries is converted or pseudonymized with the batch plans and written to
a folder named after its batch id. A replayed batch (after a failure between
writing and committing) overwrites its own folder, and the checkpoint keeps
the source offsets, so a restart neither repeats nor loses a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.functions.hashing import pseudonymize
from flatspark.operators.fixed_width import with_csv_record
from flatspark.operators.people import PEOPLE_COLUMNS
from flatspark.plans.fixed_width_jobs import CONVERSION_COLUMNS, plan_conversion
from flatspark.plans.people_jobs import plan_people
from flatspark.sources.storage import is_dir, job_dir, path_exists
from flatspark.sources.tables import Landing


def landed_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """landed_files as a streaming source."""
    path = f"{data_dir.rstrip('/')}/landed_files.parquet"
    schema = spark.read.parquet(path).schema
    if not is_dir(spark, path):
        # a single-file table: a glob keeps the streaming source on its folder
        path = path[:-1] + "[t]"
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def _run(spark: SparkSession, stream: DataFrame, process, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def run_fixed_width_stream_ingest(spark: SparkSession, data_dir: str, out: str) -> None:
    """Convert fixed-width deliveries as they land, once per path.

    A delivery whose path was delivered before (in an earlier batch, or
    earlier in received_at, file_id order within the batch) is a redelivery:
    it is recorded under ``redeliveries`` and not converted.
    """
    land = Landing(spark, data_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        files = batch.filter(F.col("file_format") == "fixed_width")
        first = files.groupBy("path").agg(F.min(F.struct("received_at", "file_id")).alias("f"))
        kept = files.join(first, "path").filter(F.col("file_id") == F.col("f.file_id")).drop("f")
        if path_exists(s, f"{out}/paths"):
            # A replayed batch must not take its own paths for earlier ones.
            earlier = s.read.parquet(f"{out}/paths").filter(F.col("batch") < batch_id)
            kept = kept.join(earlier, "path", "left_anti")
        kept = kept.cache()
        redeliveries = files.join(kept.select("file_id"), "file_id", "left_anti").select("file_id", "path")
        conv = plan_conversion(land, landed=kept, store_status=True)
        rows = with_csv_record(conv.rows).select(*CONVERSION_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
        conv.rejected().write.mode("overwrite").parquet(f"{out}/rejected/batch={batch_id}")
        redeliveries.write.mode("overwrite").parquet(f"{out}/redeliveries/batch={batch_id}")
        written = s.read.parquet(f"{out}/rows/batch={batch_id}").groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
        rejected = s.read.parquet(f"{out}/rejected/batch={batch_id}").select("file_id", F.lit("rejected").alias("ended"))
        skipped = redeliveries.select("file_id", F.lit("redelivered").alias("ended"))
        progress = files.select("file_id").join(rejected.unionByName(skipped), "file_id", "left").join(written, "file_id", "left")
        progress.select(
            "file_id", F.coalesce("ended", F.lit("converted")).alias("status"), F.coalesce("n", F.lit(0)).alias("output_rows")
        ).write.mode("overwrite").parquet(f"{out}/progress/batch={batch_id}")
        kept.select("path").write.mode("overwrite").parquet(f"{out}/paths/batch={batch_id}")
        kept.unpersist()

    _run(spark, landed_stream(spark, data_dir), process, f"{out}/_checkpoint")


def fixed_width_stream_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the fixed-width stream ingest to the end of what has landed and return all converted rows."""
    out = output_dir or job_dir(spark, "fixed_width_stream_ingest", data_dir)
    run_fixed_width_stream_ingest(spark, data_dir, out)
    if not path_exists(spark, f"{out}/rows"):
        return spark.createDataFrame([], "file_id bigint, line_no bigint, is_header boolean, fields array<string>, csv_record string")
    return spark.read.parquet(f"{out}/rows").select(*CONVERSION_COLUMNS)


def fixed_width_stream_ingest_batches(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the fixed-width stream ingest and return its progress: each delivery's batch, how it ended and its rows."""
    out = output_dir or job_dir(spark, "fixed_width_stream_ingest", data_dir)
    run_fixed_width_stream_ingest(spark, data_dir, out)
    columns = "file_id bigint, status string, output_rows bigint, batch bigint"
    if not path_exists(spark, f"{out}/progress"):
        return spark.createDataFrame([], columns).withColumnRenamed("batch", "batch_id")
    progress = spark.read.schema(columns).parquet(f"{out}/progress")
    return progress.select("file_id", F.col("batch").alias("batch_id"), "status", "output_rows")


def run_person_stream_anonymize(spark: SparkSession, data_dir: str, out: str) -> None:
    """Pseudonymize each CSV delivery once as it lands and append it to ``out/rows``."""
    land = Landing(spark, data_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        scan = plan_people(land, landed=batch)
        rows = pseudonymize(scan.table())
        s = batch.sparkSession
        rows.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
        appended = s.read.parquet(f"{out}/rows/batch={batch_id}").groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
        scan.files.select("file_id").join(appended, "file_id", "left").select(
            "file_id", F.coalesce("n", F.lit(0)).alias("appended_rows")
        ).write.mode("overwrite").parquet(f"{out}/progress/batch={batch_id}")

    _run(spark, landed_stream(spark, data_dir), process, f"{out}/_checkpoint")


def person_stream_anonymize_checkpoints(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the people stream and return which batch appended each delivery, and how many rows."""
    out = output_dir or job_dir(spark, "person_stream_anonymize", data_dir)
    run_person_stream_anonymize(spark, data_dir, out)
    columns = "file_id bigint, appended_rows bigint, batch bigint"
    if not path_exists(spark, f"{out}/progress"):
        return spark.createDataFrame([], columns).select("file_id", F.col("batch").alias("batch_id"), "appended_rows")
    progress = spark.read.schema(columns).parquet(f"{out}/progress")
    return progress.select("file_id", F.col("batch").alias("batch_id"), "appended_rows")


def person_stream_anonymize(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the people stream to the end of what has landed and return every appended record.

    Batches may see different header columns; reading them back merges the
    schemas, giving the union of columns with nulls where a file lacks one.
    """
    out = output_dir or job_dir(spark, "person_stream_anonymize", data_dir)
    run_person_stream_anonymize(spark, data_dir, out)
    if not path_exists(spark, f"{out}/rows"):
        cols = ", ".join(f"{c} string" for c in PEOPLE_COLUMNS)
        return spark.createDataFrame([], f"file_id bigint, line_no bigint, {cols}")
    df = spark.read.option("mergeSchema", True).parquet(f"{out}/rows")
    extra = [c for c in df.columns if c not in ("file_id", "line_no", "batch", *PEOPLE_COLUMNS)]
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in PEOPLE_COLUMNS]
    return df.select("file_id", "line_no", *cols, *extra)
