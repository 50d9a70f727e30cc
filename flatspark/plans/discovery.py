"""Discovery jobs: what the delivered data says about itself.

Types of CSV columns, field boundaries of files without a usable layout,
the charset of files whose declared charset is missing, wrong or
unsupported, and which columns hold personal data. All statistics are
grouped aggregates; only one small row per column or per file position
leaves an aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.functions.charset import decode_cp037, decode_cp1252, decode_utf8, utf8_decodable
from flatspark.functions.csv import csv_record
from flatspark.operators.boundaries import infer_fields
from flatspark.operators.charsets import guess_charsets
from flatspark.operators.fixed_width import fixed_width_files, unique_lines
from flatspark.operators.layouts import layout_catalog
from flatspark.plans.fixed_width_jobs import plan_conversion
from flatspark.plans.people_jobs import plan_people
from flatspark.sources.storage import materialize
from flatspark.sources.tables import Landing

# Candidate types in the order the CSV reader's inference tries them, narrowest first.
INFERRED_TYPES = ("int", "bigint", "decimal", "double", "date", "timestamp", "boolean", "string")


def _type_checks(v: Column) -> dict[str, Column]:
    integral = v.rlike("^[+-]?[0-9]+$")
    return {
        "int": integral & v.try_cast("int").isNotNull(),
        "bigint": integral & v.try_cast("bigint").isNotNull(),
        "decimal": integral & v.try_cast("decimal(38,0)").isNotNull(),
        "double": v.try_cast("double").isNotNull(),
        "date": v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(v, "yyyy-MM-dd").isNotNull(),
        "timestamp": v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$")
        & v.try_cast("timestamp").isNotNull(),
        "boolean": F.lower(v).isin("true", "false"),
    }


def _one_of_each_kind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch with one row per kind of value: the smallest value ``one`` and the number ``n`` of them."""
    for batch in batches:
        kinds = [name for name in batch.schema.names if name != "one"]
        found = pa.Table.from_batches([batch]).group_by(kinds).aggregate([("one", "min"), ("one", "count")])
        yield from found.rename_columns([*kinds, "one", "n"]).combine_chunks().to_batches()


def infer_types(cells: DataFrame) -> DataFrame:
    """The type that the CSV reader's inference gives each column: ``column_name, inferred_type, values, <type>_values``.

    ``cells`` has ``column_name`` and ``v``, the value as text; nulls say
    nothing. Inference merges the types of single values, so values that differ
    in no way that it looks at are grouped, one of each group is kept, and the
    reader itself infers from these few: by what they parse as, their shape
    with all digits alike, and the digits of whole numbers.
    """
    v = F.col("v")
    checks = _type_checks(v)
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(v, "[0-9]+", "9"), r"\p{L}+", "a"), r"[^9a.,:+\- T]+", "?")
    # Text that no candidate accepts is all one group, and so are numbers with a fraction.
    number = v.rlike(r"^[+-]?[0-9][0-9,]*([eE][+-]?[0-9]+)?$")
    plain = F.when(number, F.concat(F.lit("n"), F.length(F.regexp_replace(v, "[^0-9]", "")).cast("string"))).when(
        checks["double"], F.lit("d")
    ).when(checks["date"] | checks["timestamp"] | checks["boolean"] | v.rlike("^[0-9].*[0-9Z]$"), F.left(shape, F.lit(40))).otherwise(F.lit("text"))
    names = [f"{t}_values" for t in checks]
    # Texts are sorted to find the smallest of a kind, so each batch is first brought down to its few kinds.
    kinds = cells.where(v.isNotNull()).select("column_name", plain.alias("plain"), *[c.alias(t) for t, c in checks.items()], v.alias("one"))
    few = kinds.mapInArrow(_one_of_each_kind, kinds.withColumn("n", F.lit(0).cast("long")).schema)
    grouped = materialize(few.groupBy("column_name", "plain", *checks).agg(F.sum("n").alias("n"), F.min("one").alias("one")))
    few = {r["column_name"]: r["ones"] for r in grouped.groupBy("column_name").agg(F.collect_set("one").alias("ones")).collect()}
    spark = cells.sparkSession
    inferred = {}
    for column, ones in few.items():
        quoted = spark.createDataFrame([(x,) for x in ones], "one string").select(csv_record(F.col("one"), F.lit("")))
        reader = spark.read.options(inferSchema=True, escape='"', multiLine=True)
        inferred[column] = reader.csv(quoted.rdd.map(lambda r: r[0])).schema[0].dataType.simpleString()
    types = spark.createDataFrame(list(inferred.items()), "column_name string, inferred_type string")
    counts = grouped.groupBy("column_name").agg(
        F.sum("n").alias("values"), *[F.coalesce(F.sum(F.when(F.col(t), F.col("n"))), F.lit(0)).alias(name) for t, name in zip(checks, names)]
    )
    return counts.join(types, "column_name").select("column_name", "inferred_type", "values", *names)


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type the CSV reader's schema inference would give each people CSV column.

    Also reported: values seen, and how many fit each candidate type, which
    shows why a column fell back to a wider type (for example an 'n/a'
    balance). A hashed column must come out as string: the hash of an inferred
    number would not be the hash of the text delivered.
    """
    scan = plan_people(Landing(spark, data_dir))
    cells = scan.records.select(F.posexplode("header").alias("pos", "column_name"), "values")
    return infer_types(cells.select("column_name", F.get("values", F.col("pos")).alias("v")))


def _latin1(raw: Column) -> Column:
    return F.decode(raw, "ISO-8859-1")


def charset_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guess the charset of fixed-width files whose declared charset is missing, wrong or unsupported.

    A charset is judged by all bytes of a file, so one corrupt line does not
    hide what the rest is. ``margin`` says by how many bits the guess is
    likelier than the next best.
    """
    land = Landing(spark, data_dir)
    files = fixed_width_files(land.landed_files, layout_catalog(land.layouts))
    declared = land.layouts.select("layout_id", F.col("fixed_width_encoding").alias("declared"))
    files = files.join(declared, "layout_id", "left")
    lines = land.fw_lines.select("file_id", "raw").join(files.select("file_id", "charset"), "file_id")
    guesses = guess_charsets(lines, lines.where("charset IS NOT NULL"))
    j = files.select("file_id", "layout_id", "declared", F.col("charset").alias("declared_supported")).join(guesses, "file_id")
    # ASCII text reads alike under both supported charsets
    fits = (F.col("guessed") == "ascii") | (F.col("guessed") == F.col("declared_supported"))
    problem = (
        F.when(F.col("declared").isNull(), F.lit("missing"))
        .when(F.col("declared_supported").isNull(), F.lit("unsupported"))
        .when(~fits, F.lit("wrong"))
    )
    return j.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        "file_id", "layout_id", "declared", "problem", "guessed", "bytes", "high_bytes", "margin"
    )


def layout_infer_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose field widths for fixed-width files without a usable layout, from their lines alone.

    A line is read as UTF-8 if it is valid, else as Windows-1252. A file with
    more bytes that are spaces on a mainframe than ones that are spaces
    elsewhere is read in the mainframe's charset. Boundaries that no line
    shows, such as between two numbers that fill their fields, are not found.
    """
    land = Landing(spark, data_dir)
    files = fixed_width_files(land.landed_files, layout_catalog(land.layouts))
    unusable = files.filter(F.col("reject_reason").isNotNull() | F.col("charset").isNull()).select(
        "file_id", F.coalesce("reject_reason", F.lit("unsupported_charset")).alias("reason")
    )
    lines = materialize(unique_lines(land.fw_lines, unusable.select("file_id")))
    raw = F.col("raw")
    spaces = [F.sum(F.length(F.regexp_replace(_latin1(raw), f"[^{c}]", ""))) for c in ("@", " ")]
    mainframe = lines.groupBy("file_id").agg((spaces[0] > spaces[1]).alias("mainframe"))
    text = F.when(F.col("mainframe"), decode_cp037(raw)).when(utf8_decodable(raw), decode_utf8(raw)).otherwise(decode_cp1252(raw))
    found = infer_fields(lines.join(mainframe, "file_id").select("file_id", "line_no", text.alias("text")))
    return found.join(unusable, "file_id").select(
        "file_id", "reason", "lines", F.col("width").alias("line_width"), "field_starts", F.col("widths").alias("proposed_widths")
    )


def _column_features(values: DataFrame, keys: list[str]) -> DataFrame:
    """Per column: shares of value shapes that separate personal from other data."""
    v = F.col("v")
    return values.filter(v.isNotNull() & (v != "")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("values"),
        F.avg(F.length(v)).alias("avg_len"),
        F.least(F.approx_count_distinct(v) / F.count(F.lit(1)), F.lit(1.0)).alias("distinct_share"),
        F.avg(v.rlike("^[^0-9]+$").cast("double")).alias("no_digit_share"),
        F.avg(v.rlike("^[0-9.+-]+$").cast("double")).alias("numeric_share"),
        F.avg(v.rlike("^[\\p{Lu}][\\p{Ll}]+").cast("double")).alias("capitalized_share"),
        F.avg(F.contains(v, F.lit("@")).cast("double")).alias("at_share"),
        F.avg(F.contains(v, F.lit(" ")).cast("double")).alias("space_share"),
        F.avg(v.rlike("[0-9]+ [\\p{L}]").cast("double")).alias("street_share"),
        F.avg(v.rlike("[0-9]{3}[-. )][0-9]{3}").cast("double")).alias("phone_share"),
        F.avg(v.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}").cast("double")).alias("date_share"),
    )


FEATURES = (
    "avg_len", "distinct_share", "no_digit_share", "numeric_share", "capitalized_share", "at_share",
    "space_share", "street_share", "phone_share", "date_share",
)


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = 0.01, steps: int = 2000, rate: float = 0.5):
    """Logistic regression by gradient descent on standardized features.

    Returns (mean, scale, weights, bias). Used on per-column summaries, a few
    rows per layout field or CSV column, never on data rows.
    """
    mean = x.mean(axis=0)
    scale = x.std(axis=0)
    scale[scale == 0] = 1.0
    z = (x - mean) / scale
    w = np.zeros(z.shape[1])
    b = 0.0
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-(z @ w + b)))
        w -= rate * (z.T @ (p - y) / len(y) + l2 * w)
        b -= rate * float(np.mean(p - y))
    return mean, scale, w, b


def personal_column_detect(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Suggest columns to pseudonymize, learned from the layouts' own personal-field lists.

    Each fixed-width layout field and each people CSV column is summarized by
    the shapes of its values (Spark aggregates). A logistic regression is
    fitted on the layout fields' summaries, labelled by their layout's
    personal_columns, and applied to every column as a column expression;
    ``suggested`` marks scores at or above ``threshold``.
    """
    land = Landing(spark, data_dir)
    conv = plan_conversion(land)
    fw_vals = conv.rows.filter(~F.col("is_header")).select(
        "layout_id", "personal", F.posexplode(F.arrays_zip("names", "fields")).alias("pos", "nf")
    ).select(
        F.lit("fixed_width").alias("source"), "layout_id", F.col("nf.names").alias("column_name"),
        F.array_contains("personal", F.col("nf.names")).alias("labelled_personal"), F.col("nf.fields").alias("v"),
    )
    scan = plan_people(land)
    csv_vals = scan.records.select(F.posexplode("header").alias("pos", "column_name"), "values").select(
        F.lit("csv").alias("source"), F.lit(None).cast("bigint").alias("layout_id"), "column_name",
        F.lit(None).cast("boolean").alias("labelled_personal"), F.get("values", F.col("pos")).alias("v"),
    )
    keys = ["source", "layout_id", "column_name", "labelled_personal"]
    feats = materialize(_column_features(fw_vals.unionByName(csv_vals), keys).fillna(0.0, subset=list(FEATURES)))
    train = feats.filter(F.col("labelled_personal").isNotNull()).select(*FEATURES, "labelled_personal").collect()
    if train and len({r["labelled_personal"] for r in train}) == 2:
        x = np.array([[float(r[f]) for f in FEATURES] for r in train])
        y = np.array([1.0 if r["labelled_personal"] else 0.0 for r in train])
        mean, scale, w, b = fit_logistic(x, y)
        logit = F.lit(float(b))
        for f, m, s, wi in zip(FEATURES, mean, scale, w):
            logit = logit + F.lit(float(wi)) * (F.col(f) - F.lit(float(m))) / F.lit(float(s))
        score = F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
    else:
        score = F.lit(None).cast("double")
    scored = feats.withColumn("score", F.round(score, 4))
    return scored.select(*keys, "values", *FEATURES, "score", (F.col("score") >= threshold).alias("suggested"))
