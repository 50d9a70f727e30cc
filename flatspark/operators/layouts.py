"""Checks and derived positions for the layouts table (one row per layout)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatspark.functions.charset import canonical_charset


def layout_catalog(layouts: DataFrame) -> DataFrame:
    """Validate every layout and derive its widths, starts and flags.

    Columns: layout_id, layout_name, names, widths, starts, total_width, charset,
    header_on, personal, reason, valid, convertible.

    ``reason`` is the first of count_mismatch, bad_width, unsupported_charset and
    bad_header_flag that applies. ``valid`` means no reason. ``convertible``
    ignores the header flag (an unusual flag just means no header) and is what
    the converters require.
    """
    names = F.col("column_names")
    offs = F.col("offsets")
    trimmed = F.transform(offs, lambda o: F.trim(o))
    count_bad = (
        names.isNull() | offs.isNull() | (F.size(names) == 0) | (F.size(offs) == 0) | (F.size(names) != F.size(offs))
    )
    width_bad = F.exists(
        trimmed,
        lambda o: o.isNull() | ~o.rlike("^[0-9]+$") | F.coalesce(o.try_cast("int") <= 0, F.lit(True)),
    )
    charset = canonical_charset("fixed_width_encoding")
    flag = F.lower(F.col("include_header"))
    header_bad = flag.isNull() | ~flag.isin("true", "false")
    reason = (
        F.when(count_bad, F.lit("count_mismatch"))
        .when(width_bad, F.lit("bad_width"))
        .when(charset.isNull(), F.lit("unsupported_charset"))
        .when(header_bad, F.lit("bad_header_flag"))
    )
    shape_ok = ~count_bad & ~width_bad
    widths = F.when(shape_ok, F.transform(trimmed, lambda o: o.cast("int")))
    out = layouts.select(
        "layout_id",
        "layout_name",
        names.alias("names"),
        widths.alias("widths"),
        charset.alias("charset"),
        F.coalesce(flag == F.lit("true"), F.lit(False)).alias("header_on"),
        F.coalesce(F.col("personal_columns"), F.array().cast("array<string>")).alias("personal"),
        reason.alias("reason"),
    )
    starts = F.transform(
        "widths", lambda w, i: F.aggregate(F.slice("widths", 1, i), F.lit(0), lambda a, x: a + x) + 1
    )
    return out.select(
        "*",
        starts.alias("starts"),
        F.aggregate("widths", F.lit(0), lambda a, x: a + x).alias("total_width"),
        F.col("reason").isNull().alias("valid"),
        (F.col("reason").isNull() | (F.col("reason") == F.lit("bad_header_flag"))).alias("convertible"),
    )


def field_positions(catalog: DataFrame, only_valid: bool = True) -> DataFrame:
    """One row per (layout, field): layout_id, field_no, field_name, start, width, end, personal."""
    src = catalog.filter("valid") if only_valid else catalog.filter("widths IS NOT NULL")
    z = src.select(
        "layout_id",
        "personal",
        F.posexplode(F.arrays_zip(F.col("names").alias("n"), F.col("widths").alias("w"), F.col("starts").alias("s"))),
    )
    return z.select(
        "layout_id",
        (F.col("pos") + 1).cast("int").alias("field_no"),
        F.col("col.n").alias("field_name"),
        F.col("col.s").cast("int").alias("start"),
        F.col("col.w").cast("int").alias("width"),
        (F.col("col.s") + F.col("col.w") - 1).cast("int").alias("end"),
        F.coalesce(F.array_contains("personal", F.col("col.n")), F.lit(False)).alias("personal"),
    )
