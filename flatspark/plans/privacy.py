"""Privacy checks around pseudonymization: leaks, dictionary reversal,
small quasi-identifier groups, cross-source linkage and personal-column
suggestions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.functions.hashing import DEFAULT_PERSONAL_COLUMNS, pseudonymize, sha256_hex
from flatspark.functions.text import strip_ws
from flatspark.operators.people import current_records, hash_personal
from flatspark.plans.fixed_width_jobs import fixed_width_scan, plan_conversion
from flatspark.plans.people_jobs import _valid_with_files, plan_people
from flatspark.sources.storage import stored
from flatspark.sources.tables import Landing


def plaintext_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose passed-through columns still contain the hashed first or last name."""
    t = plan_people(Landing(spark, data_dir)).table()
    passthrough = [c for c in t.columns if c not in ("file_id", "line_no", *DEFAULT_PERSONAL_COLUMNS)]

    def leaks(part: str) -> list[Column]:
        name = strip_ws(part)
        return [
            F.when((F.length(name) >= 3) & F.contains(F.lower(F.col(c)), F.lower(name)),
                   F.struct(F.lit(c).alias("column_name"), F.lit(part).alias("name_part")))
            for c in passthrough
        ]

    # Only hits become rows: few records have any.
    hits = F.array_compact(F.array(*leaks("first_name"), *leaks("last_name")))
    return t.select("file_id", "line_no", F.inline(hits))


def pseudonym_reversal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many name digests a dictionary of plaintext names from fixed-width files reverses."""
    scan = fixed_width_scan(spark, data_dir)
    dictionary = (
        scan.filter(F.col("field_name").isin("first_name", "last_name") & (F.col("value") != ""))
        .select(sha256_hex("value").alias("digest"))
        .distinct()
    )
    anon = pseudonymize(plan_people(Landing(spark, data_dir)).table())
    digests = anon.select(
        F.explode(F.array(
            F.struct(F.lit("first_name").alias("column_name"), F.col("first_name").alias("digest")),
            F.struct(F.lit("last_name").alias("column_name"), F.col("last_name").alias("digest")),
        )).alias("d")
    ).select("d.*").filter(F.col("digest").isNotNull()).distinct()
    marked = digests.join(dictionary.withColumn("known", F.lit(True)), "digest", "left")
    g = marked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("digests"), F.count_if(F.col("known").isNotNull()).alias("reversible")
    )
    cols = spark.createDataFrame([("first_name",), ("last_name",)], "column_name string")
    g = cols.join(g, "column_name", "left").select(
        "column_name", F.coalesce("digests", F.lit(0)).alias("digests"), F.coalesce("reversible", F.lit(0)).alias("reversible")
    )
    return g.withColumn("share", F.when(F.col("digests") > 0, F.col("reversible") / F.col("digests")))


def birth_year() -> Column:
    """Year of a valid yyyy-MM-dd birth_date, else null."""
    valid = F.col("birth_date").rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date("birth_date", "yyyy-MM-dd").isNotNull()
    return F.when(valid, F.substring("birth_date", 1, 4).cast("int"))


def quasi_identifier_groups(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """(birth year, region) groups of current person records with fewer than ``k`` persons."""
    cur = current_records(hash_personal(_valid_with_files(plan_people(Landing(spark, data_dir)))))
    g = cur.select(birth_year().alias("birth_year"), "region_code").groupBy("birth_year", "region_code").agg(
        F.count(F.lit(1)).alias("persons")
    )
    return g.filter(F.col("persons") < k)


def cross_format_pseudonym_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymized (first, last) name pairs in payroll fixed-width files, in people CSVs, and in both."""
    land = Landing(spark, data_dir)
    conv = plan_conversion(land)
    payroll_ids = land.layouts.filter(F.col("layout_name") == "payroll_v2").select("layout_id")
    rows = conv.rows.filter(~F.col("is_header")).join(payroll_ids, "layout_id", "left_semi")
    pos_f = F.array_position("names", "first_name")
    pos_l = F.array_position("names", "last_name")
    fw = rows.select(
        F.when(pos_f > 0, F.get("fields", (pos_f - 1).cast("int"))).alias("f"),
        F.when(pos_l > 0, F.get("fields", (pos_l - 1).cast("int"))).alias("l"),
    ).filter((F.col("f") != "") & (F.col("l") != ""))
    fw_pairs = fw.select(sha256_hex("f").alias("f"), sha256_hex("l").alias("l")).distinct().withColumn("in_fw", F.lit(1))
    anon = pseudonymize(plan_people(land).table())
    csv_pairs = (
        anon.select(F.col("first_name").alias("f"), F.col("last_name").alias("l"))
        .filter(F.col("f").isNotNull() & F.col("l").isNotNull())
        .distinct()
        .withColumn("in_csv", F.lit(1))
    )
    j = fw_pairs.join(csv_pairs, ["f", "l"], "full")
    return j.agg(
        F.count("in_fw").alias("payroll_pairs"),
        F.count("in_csv").alias("csv_pairs"),
        F.count_if(F.col("in_fw").isNotNull() & F.col("in_csv").isNotNull()).alias("shared_pairs"),
    )


def person_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group person ids linked, directly or through others, by a shared email address.

    An email address of several persons links each of them to the smallest one,
    their hub; addresses of a single person link nobody and are left out, as are
    persons without links. Connected components then come from minimum-label
    propagation on the person-hub graph, with pointer jumping: each round gives
    every hub the smallest label among its persons, every person the smallest
    label among its hubs, and then every person the label of its label. Labels
    are always person ids of the same component, so the jump is safe and long
    chains collapse in few rounds. Rounds run until no label changes.
    """
    v = _valid_with_files(plan_people(Landing(spark, data_dir)), require_updated_at=False)
    pairs = stored(v.select("person_id", F.lower(F.trim(F.col("email"))).alias("email")).distinct(), "person-emails")
    edges = stored(shared_addresses(pairs), "person-links")
    labels = stored(edges.select("person_id", F.col("person_id").alias("label")).distinct(), "person-labels")
    while True:
        by_hub = edges.join(labels, "person_id").groupBy("hub").agg(F.min("label").alias("hlabel"))
        proposed = edges.join(by_hub, "hub").groupBy("person_id").agg(F.min("hlabel").alias("plabel"))
        step = labels.join(proposed, "person_id").select(
            "person_id", F.least("label", "plabel").alias("label"), F.col("label").alias("old")
        )
        hop = step.select(F.col("person_id").alias("label"), F.col("label").alias("hop"))
        new = stored(
            step.join(hop, "label", "left").select(
                "person_id", F.least("label", F.coalesce("hop", "label")).alias("label"), "old"
            ),
            "person-labels",
        )
        labels = new.drop("old")
        if new.filter(F.col("label") != F.col("old")).isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    linked = labels.join(sizes, "label").select("person_id", F.col("label").alias("component"), "size")
    alone = pairs.select("person_id").distinct().join(labels, "person_id", "left_anti")
    return linked.union(alone.select("person_id", "person_id", F.lit(1).cast("bigint")))


def shared_addresses(pairs: DataFrame) -> DataFrame:
    """``person_id, hub`` for every person in ``person_id, email`` who shares an address; the hub is its smallest person."""
    hubs = pairs.where("email IS NOT NULL").groupBy("email").agg(F.min("person_id").alias("hub"), F.max("person_id").alias("last"))
    return pairs.join(hubs.where("hub < last").drop("last"), "email").select("person_id", "hub").distinct()
