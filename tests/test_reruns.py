"""Jobs run again: what they leave on disk when a file's lines change or a run stops halfway."""

import glob
import os
from datetime import date, datetime

import pytest

from flatspark.plans import discovery, fixed_width_jobs
from flatspark.streaming import ingest

LAYOUTS = "layout_id bigint, layout_name string, column_names array<string>, offsets array<string>, " \
    "fixed_width_encoding string, include_header string, delimited_encoding string, personal_columns array<string>"
FILES = "file_id bigint, path string, file_format string, layout_id bigint, source_system string, " \
    "business_date date, received_at timestamp_ntz"


def landing(spark, folder, lines, charset="windows-1252"):
    """A made-up intake of two one-layout files, one per day; ``lines`` maps file ids to raw lines."""
    tables = {
        "layouts": ([(1, "codes", ["a", "b"], ["2", "3"], charset, "False", "utf-8", [])], LAYOUTS),
        "landed_files": (
            [(i, f"landing/f{i}.dat", "fixed_width", 1, "s", date(2026, 1, i), datetime(2026, 1, i)) for i in (1, 2)], FILES
        ),
        "fw_lines": (
            [(f, n, raw, "\n") for f, rows in lines.items() for n, raw in enumerate(rows, 1)],
            "file_id bigint, line_no bigint, raw binary, line_end string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


GOOD = {1: [b"ab1  ", b"cd2  "], 2: [b"ef3  "]}
BROKEN = {1: [b"ab1  ", b"\x81d2  "], 2: [b"ef3  "]}


def test_backfill_replaces_whole_dates(spark, tmp_path):
    out = str(tmp_path / "out")
    first = landing(spark, tmp_path / "first", GOOD)
    assert fixed_width_jobs.conversion_backfill(spark, first, output_dir=out).count() == 3
    again = landing(spark, tmp_path / "again", BROKEN)
    rows = fixed_width_jobs.conversion_backfill(spark, again, "2026-01-01", "2026-01-01", output_dir=out)
    assert rows.count() == 0
    kept = spark.read.parquet(f"{out}/converted").select("business_date", "csv_record", "reason").collect()
    assert {tuple(r) for r in kept} == {(date(2026, 1, 1), None, "undecodable"), (date(2026, 1, 2), "ef,3", None)}


def test_a_file_rejected_now_keeps_no_csv(spark, tmp_path):
    out = str(tmp_path / "out")
    fixed_width_jobs.fixed_width_to_csv(spark, landing(spark, tmp_path / "first", GOOD), out)
    assert len(glob.glob(f"{out}/csv/file_id=*")) == 2
    fixed_width_jobs.fixed_width_to_csv(spark, landing(spark, tmp_path / "again", BROKEN), out)
    assert [os.path.basename(p) for p in glob.glob(f"{out}/csv/file_id=*")] == ["file_id=2"]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/rejected").collect()] == [(1, "undecodable")]


def test_utf8_under_a_windows_1252_layout_is_reported(spark, tmp_path):
    lines = {1: ["éa1  ".encode(), "öb2  ".encode()], 2: ["éa1  ".encode("cp1252")]}
    found = discovery.charset_detect(spark, landing(spark, tmp_path / "t", lines)).collect()
    assert [(r.file_id, r.problem, r.guessed) for r in found] == [(1, "wrong", "utf-8")]


def test_stream_progress_lists_each_delivery_once(spark, sf001, tmp_path):
    out = str(tmp_path)
    first = {tuple(r) for r in ingest.fixed_width_stream_ingest_batches(spark, sf001, out).collect()}
    files = spark.read.parquet(f"{sf001}/landed_files.parquet").filter("file_format = 'fixed_width'").collect()
    assert sorted(r[0] for r in first) == sorted(f.file_id for f in files)
    rows = {r.file_id: r["count"] for r in fixed_width_jobs.fixed_width_to_csv(spark, sf001, f"{out}/batch").groupBy("file_id").count().collect()}
    seen = set()
    for f in sorted(files, key=lambda f: (f.received_at, f.file_id)):
        (_, _, status, n), = [r for r in first if r[0] == f.file_id]
        if f.path in seen:
            assert (status, n) == ("redelivered", 0)
        elif status == "converted":
            assert n == rows.get(f.file_id, 0)
        else:
            assert status == "rejected" and n == 0 and f.file_id not in rows
        seen.add(f.path)
    assert {tuple(r) for r in ingest.fixed_width_stream_ingest_batches(spark, sf001, out).collect()} == first
