"""People deliveries as tables for analysis: typed values, full histories and a release without rare persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from flatspark.functions.hashing import DEFAULT_PERSONAL_COLUMNS, pseudonymize
from flatspark.operators.ordering import prior_in_group
from flatspark.operators.people import CURRENT_COLUMNS, PEOPLE_COLUMNS, current_records, hash_personal
from flatspark.plans.people_jobs import _valid_with_files, plan_people
from flatspark.plans.privacy import birth_year
from flatspark.sources.storage import job_dir, stored
from flatspark.sources.tables import Landing

# Column: the form its text must have, and its type.
TYPED_COLUMNS = {
    "person_id": (r"^[0-9]+\z", "bigint"),
    "birth_date": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "date"),
    "signup_ts": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "timestamp_ntz"),
    "balance": (r"^-?[0-9]+(\.[0-9]{1,2})?\z", "decimal(18,2)"),
    "updated_at": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "timestamp_ntz"),
    "consent_flag": (r"^[YyNn]\z", "boolean"),
}


def people_typed_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pseudonymized people records with typed columns, stored under ``<out>/people``.

    Spaces around a value don't matter. A value of another form, or too large
    for its type, becomes null, and ``unreadable`` names its column.
    """
    out = output_dir or job_dir(spark, "people_typed_table", data_dir)
    text = pseudonymize(plan_people(Landing(spark, data_dir)).table())
    typed = {
        c: F.when(F.trim(c).rlike(form), F.trim(c).try_cast(kind)).alias(c) for c, (form, kind) in TYPED_COLUMNS.items()
    }
    lost = [F.when(F.col(c).isNotNull() & v.isNull(), F.lit(c)) for c, v in typed.items()]
    rows = text.select(
        "file_id", "line_no", *[typed.get(c, F.col(c)) for c in PEOPLE_COLUMNS],
        F.array_compact(F.array(*lost)).alias("unreadable"),
    )
    rows.write.mode("overwrite").parquet(f"{out}/people")
    return spark.read.parquet(f"{out}/people")


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every person's pseudonymized record, with the period in which it was valid.

    Updates take their place by updated_at, however late they arrived. Equal
    consecutive states are one version, and a return to earlier values is a
    new one. Running values are computed in pieces, so a person with very many
    updates is spread over tasks.
    """
    updates = hash_personal(_valid_with_files(plan_people(Landing(spark, data_dir))))
    # As bytes, digests take half the room wherever states are sorted and stored.
    updates = updates.withColumns({c: F.unhex(c) for c in DEFAULT_PERSONAL_COLUMNS})
    best = F.max(F.struct("received_at", "file_id", "line_no", F.struct(*CURRENT_COLUMNS).alias("state")))
    states = updates.groupBy("person_id", "updated_at").agg(best["state"].alias("state"))
    states = prior_in_group(states, ["person_id"], ["updated_at"], "state", "last", "before")
    starts = states.filter(~F.col("state").eqNullSafe(F.col("before"))).select(
        "person_id", "state", F.col("updated_at").alias("valid_from"), F.lit(1).alias("one")
    )
    numbered = prior_in_group(starts, ["person_id"], ["valid_from"], "one", "sum", "earlier")
    numbered = numbered.withColumn("version", (F.coalesce("earlier", F.lit(0)) + 1).cast("int"))
    following = numbered.select("person_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    versions = numbered.join(following, ["person_id", "version"], "left").select(
        "person_id", "version", "state.*", "valid_from", "valid_to"
    )
    return versions.withColumns({c: F.lower(F.hex(c)) for c in DEFAULT_PERSONAL_COLUMNS})


def people_k_anonymous_release(
    spark: SparkSession, data_dir: str, k: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Current persons without ids, as precise as at least ``k`` of them allow.

    Birth year and region first; who is too rare there is grouped by decade
    and region, then by decade alone. Who is still too rare is withheld, and
    ``<out>/withheld`` says how many those are.
    """
    out = output_dir or job_dir(spark, "people_k_anonymous_release", data_dir)
    current = current_records(hash_personal(_valid_with_files(plan_people(Landing(spark, data_dir)))))
    people = stored(current.select(birth_year().alias("year"), F.col("region_code").alias("region"), "status"), "released-people")
    # Levels are decided on one row per year and region, a table that doesn't grow with the persons.
    decade = F.floor(F.col("year") / 10).cast("int") * 10
    groups = people.groupBy("year", "region").agg(F.count(F.lit(1)).alias("n")).withColumn("decade", decade)
    rare = F.when(F.col("n") < k, F.col("n")).otherwise(0)
    groups = groups.withColumn("n2", F.sum(rare).over(Window.partitionBy("decade", "region")))
    rarer = F.when((F.col("n") < k) & (F.col("n2") < k), F.col("n")).otherwise(0)
    groups = groups.withColumn("n3", F.sum(rarer).over(Window.partitionBy("decade")))
    level = F.when(F.col("n") >= k, 1).when(F.col("n2") >= k, 2).when(F.col("n3") >= k, 3)
    groups = stored(groups.withColumn("level", level), "release-levels")
    groups.filter("level IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("withheld")).write.mode("overwrite").json(
        f"{out}/withheld"
    )
    g = groups.filter("level IS NOT NULL").select("level", "decade", F.col("year").alias("g_year"), F.col("region").alias("g_region"))
    found = people.join(g, F.col("year").eqNullSafe(F.col("g_year")) & F.col("region").eqNullSafe(F.col("g_region")))
    born = F.when(F.col("level") == 1, F.lpad(F.col("year").cast("string"), 4, "0")).otherwise(
        F.concat(F.lpad(F.col("decade").cast("string"), 4, "0"), F.lit("s"))
    )
    region = F.when(F.col("level") == 3, F.lit("*")).otherwise(F.col("region"))
    return found.select("level", born.alias("born"), region.alias("region"), "status")
