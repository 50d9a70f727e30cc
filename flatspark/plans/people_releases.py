"""Pseudonymized people data as it leaves the intake: one file per source, and without those who withdrew consent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.functions.csv import csv_record
from flatspark.functions.hashing import pseudonymize
from flatspark.operators.ordering import prior_in_group
from flatspark.operators.people import PEOPLE_COLUMNS, UPDATED_AT_FORM
from flatspark.plans.people_jobs import plan_people
from flatspark.sources.single_files import write_single_files
from flatspark.sources.storage import job_dir, path_exists, stored
from flatspark.sources.tables import Landing


def people_single_file_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each source's pseudonymized people data as one ordered CSV file, and where each record stands in it.

    Writes ``<out>/files/<source>.csv`` and the returned index, byte positions
    included, to ``<out>/index``, so that a record is found without reading its file.
    """
    out = output_dir or job_dir(spark, "people_single_file_export", data_dir)
    scan = plan_people(Landing(spark, data_dir))
    people = pseudonymize(scan.table()).join(scan.files.select("file_id", "source", "received_at"), "file_id")
    record = csv_record(*[F.col(c) for c in PEOPLE_COLUMNS])
    order = ["received_at", "file_id", "line_no"]
    rows = people.select("source", *order, record.alias("csv_record")).withColumn("taken", F.octet_length("csv_record").cast("long") + 2)
    header = ",".join(PEOPLE_COLUMNS)
    start = (F.coalesce("before", F.lit(0)) + len(header) + 2).alias("byte_start")
    placed = prior_in_group(rows, ["source"], order, "taken", kind="sum", name="before").select("source", "file_id", "line_no", "csv_record", start, "taken")
    placed = stored(placed, "placed-records")
    write_single_files(placed, f"{out}/files", "source", "byte_start", "csv_record", header)
    index = placed.select("source", "file_id", "line_no", "byte_start", (F.col("taken") - 2).alias("byte_length"))
    index.write.mode("overwrite").parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/index")


def withdrawn_persons(records: DataFrame) -> DataFrame:
    """``person`` of those whose newest answer is no.

    ``records`` has ``person`` (null if unknown), ``consent_flag``, ``updated_at``,
    ``received_at``, ``file_id`` and ``line_no``. An answer is Y or N; a record
    without a readable ``updated_at`` doesn't decide.
    """
    answer = F.upper(F.trim("consent_flag"))
    updated = F.when(F.col("updated_at").rlike(UPDATED_AT_FORM), F.col("updated_at").try_cast("timestamp_ntz"))
    answers = records.select("person", answer.alias("answer"), F.struct(updated.alias("updated"), "received_at", "file_id", "line_no").alias("at"))
    answers = answers.where("person IS NOT NULL AND answer IN ('Y', 'N') AND at.updated IS NOT NULL")
    return answers.groupBy("person").agg(F.max_by("answer", "at").alias("answer")).where("answer = 'N'").select("person")


def consent_withdrawal_purge(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The pseudonymized people data without persons who withdrew their consent, older deliveries included.

    ``<out>/people`` keeps the records of each delivery in a folder of its own;
    every run adds the deliveries that are new. A purge rewrites only the ones
    that lose records. Each rewritten one also holds a row without ``line_no``
    that reports what it lost: ``removed`` records of persons who withdrew, and
    ``withheld`` ones that can't be tied to a person.
    """
    out = output_dir or job_dir(spark, "consent_withdrawal_purge", data_dir)
    store = f"{out}/people"
    land = Landing(spark, data_dir)
    scan = plan_people(land)
    columns = ["file_id", "line_no", *scan.columns]
    person = F.when(F.col("person_id").rlike("^[0-9]+$"), F.regexp_replace("person_id", "^0+(?=[0-9])", ""))
    # Decided by the deliveries themselves: a purge removes the answers too.
    answers = scan.table().join(scan.files.select("file_id", "received_at"), "file_id").withColumn("person", person)
    withdrawn = withdrawn_persons(answers).withColumn("withdrawn", F.lit(True))
    new = scan.table()
    schema = new.withColumns({"removed": F.lit(None).cast("long"), "withheld": F.lit(None).cast("long")}).schema
    if path_exists(spark, f"{store}/_SUCCESS"):
        known = spark.read.schema(schema).parquet(store).select("file_id").distinct()
        new = plan_people(land, landed=land.landed_files.join(known, "file_id", "left_anti"), columns=scan.columns).table()
    pseudonymize(new).repartitionByRange("file_id", "line_no").write.mode("append").partitionBy("file_id").parquet(store)
    held = spark.read.schema(schema).parquet(store)
    records = held.where("line_no IS NOT NULL").withColumn("person", person)
    judged = stored(records.join(withdrawn, "person", "left"), "judged-people")
    lost = judged.groupBy("file_id").agg(F.count_if("withdrawn").alias("removed"), F.count_if(F.col("person").isNull()).alias("withheld"))
    lost = stored(lost.where("removed + withheld > 0"), "purged-deliveries")
    rest = judged.where("withdrawn IS NULL AND person IS NOT NULL").select(*columns)
    if not lost.isEmpty():
        earlier = held.where("line_no IS NULL").groupBy("file_id").agg(F.sum("removed").alias("r"), F.sum("withheld").alias("w"))
        report = lost.join(earlier, "file_id", "left").select(
            "file_id", (F.col("removed") + F.coalesce("r", F.lit(0))).alias("removed"), (F.col("withheld") + F.coalesce("w", F.lit(0))).alias("withheld")
        )
        kept = rest.join(lost.select("file_id"), "file_id", "left_semi").unionByName(stored(report, "purge-report"), allowMissingColumns=True)
        ordered = kept.select([f.name for f in schema]).repartitionByRange("file_id", "line_no")
        ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(store)
    return rest
