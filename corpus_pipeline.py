"""Turns raw documents into a training mix, one stage after another.

Every stage reads what the stage before it kept, from Parquet, and works on all
of it: text that reads unlike trusted text goes, one document of each
near-duplicate group stays, documents that hold benchmark items go, secrets are
blanked out, and the rest is mixed to target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.llm import decontamination, jaccard_join, mixing, quality_model, secret_scan
from flatspark.sources.storage import materialize, run_dir, stored

OWN = ("doc_id", "text", "lang", "source")


def packed(docs: DataFrame) -> DataFrame:
    """Put columns that no operator reads into one, so that an operator's own columns can't clash with them."""
    rest = [F.col(c) for c in docs.columns if c not in OWN]
    return docs.select(*[c for c in docs.columns if c in OWN], F.struct(*rest).alias("_rest") if rest else F.lit(None).cast("string").alias("_rest"))


def unpacked(rows: DataFrame, docs: DataFrame, *more: str) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return rows.select(*[F.col(c) if c in OWN else F.col("_rest")[c].alias(c) for c in docs.columns], *more)


def keep_trusted_style(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike text labelled good, toxic and repetitive ones; empty ones go too."""
    labels = quality_model.read_labels(spark, sf_dir)
    judged = stored(quality_model.judge(packed(docs), *quality_model.train(docs, labels)), "judged-documents")
    return unpacked(judged.where(quality_model.accepted(judged, quality_model.trusted(labels))), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents without an id stay. Where an id repeats, its different rows stay
    if any of them is kept, and equal rows become one.
    """
    found = materialize(jaccard_join.join_similar(docs).groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")
    ).where("doc_id IS NOT NULL AND (NOT kept OR n > 1)"))
    rest = docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = found.where("kept")
    if repeated.isEmpty():
        return rest
    return rest.union(docs.join(repeated.select("doc_id"), "doc_id", "left_semi").select(docs.columns).distinct())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which a benchmark item stands, small edits included."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return unpacked(decontamination.match_items(packed(docs), items).where(F.size("items") == 0), docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the values of secrets in every text; ``n_chars`` follows."""
    out = docs.withColumn("text", secret_scan.redact_secrets("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each copy of a document that the mix takes, numbered by ``copy``; a column of that name is replaced."""
    docs = docs.drop("copy")
    mixed = mixing.mix_sources(packed(docs)).where("copies > 0")
    return unpacked(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))), docs, "copy")


STAGES = [
    ("quality classifier", keep_trusted_style),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", blank_secrets),
    ("mixing to target weights", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; what each kept stays in the shared work folder."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{n}")
        docs = spark.read.parquet(f"{folder}/stage-{n}")
    return docs
