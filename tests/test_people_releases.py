"""Single-file exports read back by their index, and consent withdrawals on made-up people."""

import glob
import os

import pytest
from pyspark.sql import DataFrame

from flatspark.operators.people import PEOPLE_COLUMNS
from flatspark.plans import people_jobs, people_releases
from flatspark.sources import single_files


def join_bytes(spark, target, parts):
    """What a file system that can join files does."""
    local = lambda p: p.removeprefix("file:")
    with open(local(target), "ab") as f:
        for part in parts:
            f.write(open(local(part), "rb").read())
            os.remove(local(part))


@pytest.mark.parametrize("joined", [False, True])
def test_every_record_is_found_by_its_index(spark, sf001, tmp_out, monkeypatch, joined):
    if joined:
        monkeypatch.setattr(single_files, "can_concat", lambda *_: True)
        monkeypatch.setattr(single_files, "concat", join_bytes)
    rows = people_releases.people_single_file_export(spark, sf001, tmp_out).collect()
    expected = {(r.file_id, r.line_no): r for r in people_jobs.anonymize_csv(spark, sf001, f"{tmp_out}/plain").collect()}
    received = {r.file_id: r.received_at for r in spark.read.parquet(f"{sf001}/landed_files.parquet").collect()}
    assert len(rows) == len(expected)
    assert sorted(os.listdir(f"{tmp_out}/files")) == sorted(x for s in {r.source for r in rows} for x in (f"{s}.csv", f".{s}.csv.crc") if os.path.exists(f"{tmp_out}/files/{x}"))
    for source in {r.source for r in rows}:
        data = open(f"{tmp_out}/files/{source}.csv", "rb").read()
        at = len(",".join(PEOPLE_COLUMNS)) + 2
        assert data[:at].decode() == ",".join(PEOPLE_COLUMNS) + "\r\n"
        for r in sorted((r for r in rows if r.source == source), key=lambda r: (received[r.file_id], r.file_id, r.line_no)):
            assert r.byte_start == at
            at += r.byte_length + 2
            record, person = data[r.byte_start : at].decode(), expected[r.file_id, r.line_no]
            assert record.endswith("\r\n") and record.startswith(f"{person.person_id or ''},{person.first_name or ''},")
        assert at == len(data)


def test_several_tasks_write_one_file(spark, tmp_out, monkeypatch):
    """No task gets a whole file on a mounted disk. The file replaces one that was written elsewise, with checksums."""
    lines = lambda count: spark.range(count, numPartitions=7).selectExpr("'a 1' AS k", "4 + id * 7 AS at", "lpad(id, 5, '0') AS line")
    with monkeypatch.context() as patch:
        patch.setattr(single_files, "mounted_path", lambda *_: None)
        single_files.write_single_files(lines(5000), tmp_out, "k", "at", "line", "no")
    monkeypatch.setattr(DataFrame, "repartition", None)
    single_files.write_single_files(lines(4000), tmp_out, "k", "at", "line", "no")
    assert spark.read.text(f"{tmp_out}/a 1.csv", wholetext=True).head()[0] == "no\r\n" + "".join(f"{n:05d}\r\n" for n in range(4000))


def test_withdrawn_persons_leave_every_delivery(spark, tmp_path):
    header = ",".join(PEOPLE_COLUMNS)
    line = lambda person, updated, flag: f"{person},Ann,Lee,Road,,,,,,,,{updated},{flag}"
    day = lambda n: f"2026-01-{n:02d} 00:00:00"
    deliveries = {  # made-up people
        1: [line("7", day(1), ""), line("8", day(1), "y"), line("9", day(5), " n ")],
        2: [line("007", day(2), "N"), line("8", "soon", "N"), line("9", day(6), "Y"), line("x1", day(1), "Y")],
        3: [line("8", day(3), "maybe"), line("10", day(3), "")],
        4: [line("7", day(9), "")],
    }
    rows = [(f, n, text) for f, lines in deliveries.items() for n, text in enumerate([header, *lines], 1)]
    spark.createDataFrame(rows, "file_id long, line_no long, line string").write.parquet(f"{tmp_path}/person_lines.parquet")
    files = spark.range(1, 5).selectExpr("id AS file_id", "'csv' AS file_format", "'s' AS source_system", "current_date() AS business_date", "current_timestamp() AS received_at")
    files.write.parquet(f"{tmp_path}/landed_files.parquet")
    out, expected = str(tmp_path / "out"), {(1, 3), (1, 4), (2, 3), (2, 4), (3, 2), (3, 3)}
    plain = people_releases.path_exists(spark, f"{out}/people")
    assert not plain
    got = people_releases.consent_withdrawal_purge(spark, str(tmp_path), out)
    assert {(r.file_id, r.line_no) for r in got.collect()} == expected
    files = lambda: {p: os.path.getmtime(p) for p in glob.glob(f"{out}/people/file_id=*/part-*")}
    before = files()
    stored = spark.read.parquet(f"{out}/people")
    assert {(r.file_id, r.line_no) for r in stored.where("line_no IS NOT NULL").collect()} == expected
    assert {(r.file_id, r.removed, r.withheld) for r in stored.where("line_no IS NULL").collect()} == {(1, 1, 0), (2, 1, 1), (4, 1, 0)}
    assert people_releases.consent_withdrawal_purge(spark, str(tmp_path), out).count() == 6 and files() == before
