"""What a task holds in memory doesn't grow with the lines that it reads."""

import pyarrow as pa
from pyspark.sql import functions as F

from flatspark.operators.fixed_width import unique_lines
from flatspark.plans import discovery, fixed_width_jobs


def test_lines_pass_by_their_files_unsorted(spark, capsys):
    lines = spark.range(100).select(F.lit(1).cast("long").alias("file_id"), (F.col("id") % 50).alias("line_no"), F.lit(b"x").alias("raw"))
    found = unique_lines(lines, spark.range(3).select(F.col("id").alias("file_id")))
    found.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert found.count() == 50


def test_only_suspicious_lines_are_compared(spark, tmp_path, monkeypatch):
    """Lines that landed twice are quarantined once, without a comparison of all lines."""
    layout = [(1, "l", ["a", "b"], ["2", "2"], ["a"], "utf-8", "true")]
    spark.createDataFrame(
        layout, "layout_id long, layout_name string, column_names array<string>, offsets array<string>, personal_columns array<string>, fixed_width_encoding string, include_header string"
    ).write.parquet(f"{tmp_path}/layouts.parquet")
    spark.sql(
        "SELECT 5L AS file_id, 'p' AS path, 'fixed_width' AS file_format, 1L AS layout_id, 's' AS source_system, current_date() AS business_date, current_timestamp() AS received_at"
    ).write.parquet(f"{tmp_path}/landed_files.parquet")
    texts = [b"a b ", b"1 2 ", b"", b"a b ", b"1", b"1 2 3", b"\xff"]  # made-up lines, the last one corrupted
    rows = [(5, n, text, "\n") for n, text in enumerate(texts, 1)] * 2
    spark.createDataFrame(rows, "file_id long, line_no long, raw binary, line_end string").write.parquet(f"{tmp_path}/fw_lines.parquet")
    monkeypatch.setattr("flatspark.operators.fixed_width.unique_lines", None)
    got = fixed_width_jobs.line_quarantine(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted((r.line_no, r.reason) for r in got.collect()) == [(3, "blank"), (4, "header_copy"), (5, "short"), (6, "long"), (7, "undecodable")]


def test_a_batch_of_values_comes_down_to_its_kinds():
    batch = pa.RecordBatch.from_pydict({"column_name": ["c"] * 900, "plain": ["n1", "n1", None] * 300, "one": [str(n % 9) for n in range(900)]})
    rows = [r for b in discovery._one_of_each_kind([batch]) for r in b.to_pylist()]
    assert rows == [{"column_name": "c", "plain": "n1", "one": "0", "n": 600}, {"column_name": "c", "plain": None, "one": "2", "n": 300}]
