"""Jobs over payroll extracts: monthly totals and the move to the member roster layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.plans.fixed_width_jobs import plan_conversion
from flatspark.plans.roster import ROSTER_LAYOUT
from flatspark.sources.fixed_width import cut_fields, format_fixed_width, write_fixed_width
from flatspark.sources.storage import job_dir, stored
from flatspark.sources.tables import Landing

PAYROLL_LAYOUT_NAME = "payroll_v2"


def _field(name: str) -> Column:
    pos = F.array_position("names", name)
    return F.when(pos > 0, F.get("fields", (pos - 1).cast("int")))


def payroll_lines(land: Landing, landed: DataFrame) -> DataFrame:
    """Data lines of the accepted payroll files among ``landed``, with names and fields."""
    payroll = land.layouts.filter(F.col("layout_name") == PAYROLL_LAYOUT_NAME).select("layout_id")
    return plan_conversion(land, landed=landed.join(payroll, "layout_id", "left_semi")).rows.filter(~F.col("is_header"))


def payroll_month_totals(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Payments, employees and the exact sum paid per pay month and currency.

    A file delivered again under the same path counts once. Payments whose
    date, amount or currency can't be read count nowhere; they go to
    ``<out>/quarantine`` with their file and line.
    """
    out = output_dir or job_dir(spark, "payroll_month_totals", data_dir)
    land = Landing(spark, data_dir)
    first = land.landed_files.groupBy("path").agg(F.min(F.struct("received_at", "file_id"))["file_id"].alias("file_id"))
    landed = land.landed_files.join(first.select("file_id"), "file_id", "left_semi")
    fields = [_field(c).alias(c) for c in ("emp_no", "pay_date", "amount", "currency")]
    paid = F.when(F.col("pay_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("pay_date").try_cast("date"))
    sum_paid = F.when(F.col("amount").rlike(r"^-?[0-9]+\.[0-9]{2}\z"), F.col("amount").try_cast("decimal(12,2)"))
    lines = payroll_lines(land, landed).select("file_id", "line_no", *fields)
    lines = stored(lines.withColumns({"paid": paid, "sum_paid": sum_paid}), "payroll-payments")
    readable = F.coalesce(
        F.col("paid").isNotNull() & F.col("sum_paid").isNotNull() & F.col("currency").rlike(r"^[A-Z]{3}\z"), F.lit(False)
    )
    lines.filter(~readable).drop("paid", "sum_paid").write.mode("overwrite").parquet(f"{out}/quarantine")
    return lines.filter(readable).groupBy(F.trunc("paid", "month").alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct(F.when(F.col("emp_no") != "", F.col("emp_no"))).alias("employees"),
        F.sum("sum_paid").cast("decimal(22,2)").alias("total"),
    )


def payroll_to_roster_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overflow: str = "truncate",
    null_value: str = "None",
) -> DataFrame:
    """Payroll lines as member-roster lines, with the names of the fields that lost characters.

    Writes one UTF-8 roster per payroll file under ``<out>/lines``, header line
    first. Payroll files know neither region nor joining date, so both hold
    ``null_value``.
    """
    out = output_dir or job_dir(spark, "payroll_to_roster_layout", data_dir)
    land = Landing(spark, data_dir)
    unknown = F.lit(None).cast("string")
    values = [_field("emp_no"), _field("first_name"), _field("last_name"), _field("address"), unknown, unknown]
    lines = payroll_lines(land, land.landed_files).select(
        "file_id", "line_no", *[v.alias(n) for v, n in zip(values, ROSTER_LAYOUT.names)]
    )
    formatted = format_fixed_width(lines, ROSTER_LAYOUT, overflow=overflow, null_value=null_value)
    cut = cut_fields(ROSTER_LAYOUT, null_value=null_value) if overflow == "truncate" else F.array().cast("array<string>")
    rows = stored(formatted.select("file_id", "line_no", "status", "line", cut.alias("cut_fields")), "payroll-roster")
    write_fixed_width(rows, f"{out}/lines", ROSTER_LAYOUT, order_by=["line_no"], partition_by=["file_id"])
    return rows.select("file_id", "line_no", "line", "cut_fields")
