"""Streaming jobs give the batch results, including after a restart."""

from pathlib import Path

from flatspark.plans import fixed_width_jobs, people_jobs, reports
from flatspark.streaming import ingest, late_cutoff


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_cutoff_stream_matches_batch_and_restarts(spark, sf001, tmp_out):
    first = late_cutoff.late_file_cutoff_stream(spark, sf001, output_dir=tmp_out)
    want = _rows(reports.late_file_cutoff(spark, sf001))
    assert _rows(first) == want
    again = late_cutoff.late_file_cutoff_stream(spark, sf001, output_dir=tmp_out)
    assert _rows(again) == want


def test_person_stream_matches_batch(spark, sf001, tmp_out):
    got = ingest.person_stream_anonymize(spark, sf001, output_dir=tmp_out)
    want = people_jobs.anonymize_csv(spark, sf001, output_dir=f"{tmp_out}/batch")
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)
    assert _rows(ingest.person_stream_anonymize(spark, sf001, output_dir=tmp_out)) == _rows(want)


def test_fixed_width_stream_skips_redeliveries(spark, sf001, tmp_out):
    got = _rows(ingest.fixed_width_stream_ingest(spark, sf001, output_dir=tmp_out))
    redelivered = {r.file_id for r in reports.redelivered_files(spark, sf001).collect()}
    conv = fixed_width_jobs.fixed_width_to_csv(spark, sf001, output_dir=f"{tmp_out}/batch")
    want = sorted(tuple(r) for r in conv.collect() if r.file_id not in redelivered)
    assert got == want


def test_replayed_batch_keeps_its_files(spark, sf001, tmp_out):
    got = _rows(ingest.fixed_width_stream_ingest(spark, sf001, output_dir=tmp_out))
    for commit in Path(tmp_out, "_checkpoint", "commits").iterdir():  # as if it had stopped before committing
        commit.unlink()
    assert _rows(ingest.fixed_width_stream_ingest(spark, sf001, output_dir=tmp_out)) == got != []


def test_people_columns_without_any_delivery(spark, sf001):
    early = people_jobs.person_snapshot_asof(spark, sf001, as_of="2025-01-01 00:00:00")
    assert early.collect() == []
