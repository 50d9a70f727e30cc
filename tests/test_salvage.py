"""Recovery of files that the converter rejects."""

import pytest
from pyspark.sql import functions as F

from flatspark.functions.charset import decode_cp037
from flatspark.plans.salvage import fixed_width_salvage
from tests import brute


def test_every_mainframe_byte(spark):
    rows = spark.createDataFrame([(bytes([b]),) for b in range(256)], "raw binary").select("raw", decode_cp037(F.col("raw")).alias("text"))
    assert all(r.text == bytes(r.raw).decode("cp037") for r in rows.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_salvage(spark, data_root, scale, tmp_out):
    folder = f"{data_root}/{scale}"
    rows = fixed_width_salvage(spark, folder, output_dir=tmp_out).collect()
    want = brute.salvaged_rows(folder)
    assert want and len(rows) == len(want)
    assert {(r.file_id, r.line_no): (r.layout_id, r.is_header, list(r.fields), r.csv_record) for r in rows} == want
    given_up = {r.file_id for r in spark.read.parquet(f"{tmp_out}/rejected").collect()}
    bad = spark.read.parquet(f"{tmp_out}/quarantine").collect()
    assert not given_up & {r.file_id for r in rows} and all(r.raw is not None for r in bad)


def test_layout_found_by_header_and_bad_line(spark, tmp_path):
    # Made-up deliveries: one with an unknown layout, one on a mainframe, one that nothing fits.
    layouts = [
        (1, "a", ["id", "name"], ["3", "5"], "cp1252", "true", "utf-8", []),
        (2, "b", ["id", "name"], ["3", "5"], "utf-8", "TRUE", "utf-8", []),
        (3, "c", ["k"], ["4"], "CP037", "false", "utf-8", []),
    ]
    spark.createDataFrame(layouts, (
        "layout_id long, layout_name string, column_names array<string>, offsets array<string>, fixed_width_encoding string, "
        "include_header string, delimited_encoding string, personal_columns array<string>"
    )).write.parquet(f"{tmp_path}/layouts.parquet")
    files = spark.createDataFrame([(1, None), (2, 3), (3, 99)], "file_id long, layout_id long").selectExpr(
        "*", "'p' AS path", "'fixed_width' AS file_format", "'s' AS source_system", "date'2026-01-01' AS business_date",
        "timestamp_ntz'2026-01-01 00:00:00' AS received_at",
    )
    files.write.parquet(f"{tmp_path}/landed_files.parquet")
    lines = [
        (1, 1, b"id name     "), (1, 2, b"1  \x81"), (1, 3, "2  é,x".encode("cp1252")), (1, 4, b""),
        (2, 1, "Aé1".encode("cp037")), (3, 1, b"who knows"),
    ]
    spark.createDataFrame(lines, "file_id long, line_no long, raw binary").withColumn("line_end", F.lit("\n")).write.parquet(f"{tmp_path}/fw_lines.parquet")
    rows = {(r.file_id, r.line_no): r for r in fixed_width_salvage(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert {k: (r.layout_id, r.is_header, r.csv_record) for k, r in rows.items()} == {
        (1, 1): (1, True, "id,name"), (1, 3): (1, False, '2,"é,x"'), (1, 4): (1, False, ","), (2, 1): (3, False, "Aé1"),
    }
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/rejected").collect()] == [(3, "missing_layout")]
    assert [bytes(r.raw) for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()] == [b"1  \x81"]
