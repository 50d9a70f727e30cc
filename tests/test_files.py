"""Fixed-width and CSV files written and read back at the byte level."""

import glob
import hashlib
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from flatspark.plans.single_files import anonymize_csv_file, anonymize_csv_files
from flatspark.sources.text_files import read_numbered_lines


def _bytes(folder):
    return [open(p, "rb").read() for p in sorted(glob.glob(os.path.join(folder, "part-*")))]


def test_line_numbers_across_splits(spark, tmp_path):
    lines = [f"{i:05d}" for i in range(3000)]
    for k in range(3):
        (tmp_path / f"f{k}.txt").write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 9000
    assert all(int(r["value"]) + 1 == r["line_no"] for r in got)


def test_csv_write_read_round_trip(spark, tmp_path):
    from flatspark.sources.delimited import read_csv, write_csv

    # made-up people rows for the test
    rows = [(1, 'Ann "A"', "12 Main St, Apt 4", "x\ny"), (2, "#Bo", " lead", None), (3, "Cy\\", "plain", "z")]
    df = spark.createDataFrame(rows, "id int, name string, address string, note string")
    out = str(tmp_path / "csv")
    write_csv(df, out, order_by=["id"])
    text = b"".join(_bytes(out)).decode("utf-8")
    assert text == (
        'id,name,address,note\r\n1,"Ann ""A""","12 Main St, Apt 4","x\ny"\r\n2,#Bo, lead,\r\n3,Cy\\,plain,z\r\n'
    )
    back = read_csv(spark, out, multi_line=True).orderBy(F.col("id").cast("int")).collect()
    assert [tuple(r) for r in back] == [("1", 'Ann "A"', "12 Main St, Apt 4", "x\ny"), ("2", "#Bo", " lead", None), ("3", "Cy\\", "plain", "z")]


def test_csv_sink_writes_header_then_records(spark, sf001, tmp_path):
    from flatspark.plans import people_jobs

    out = str(tmp_path / "sink")
    rows = people_jobs.csv_sink(spark, sf001, output_dir=out).orderBy("file_id", "line_no").collect()
    text = b"".join(_bytes(f"{out}/csv")).decode("utf-8")
    header = "person_id,first_name,last_name,address,email,phone,birth_date,region_code,signup_ts,balance,status,updated_at,consent_flag"
    assert text == header + "\r\n" + "".join(r.csv_record + "\r\n" for r in rows)


def test_fixed_width_to_csv_writes_one_ordered_csv_per_file(spark, sf001, tmp_path):
    from flatspark.plans import fixed_width_jobs

    out = str(tmp_path / "conv")
    rows = fixed_width_jobs.fixed_width_to_csv(spark, sf001, output_dir=out).collect()
    by_file = {}
    for r in sorted(rows, key=lambda r: (r.file_id, r.line_no)):
        by_file.setdefault(r.file_id, []).append(r.csv_record + "\r\n")
    written = {int(p.rsplit("=", 1)[1]) for p in glob.glob(f"{out}/csv/file_id=*")}
    assert written == set(by_file)
    for fid, records in by_file.items():
        assert b"".join(_bytes(f"{out}/csv/file_id={fid}")).decode("utf-8") == "".join(records)
    rejected = {r.file_id for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert not rejected & set(by_file)


def test_anonymize_csv_by_path(spark, tmp_path):
    # A made-up person.
    (tmp_path / "p.csv").write_text('first_name,last_name,address,code\nAnn,Lee,"1, Road",007\n,Lee,,8\n')
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    rows, seconds = anonymize_csv_file(spark, str(tmp_path / "p.csv"), str(tmp_path / "out"), executor_memory="1g")
    assert rows == 2 and seconds > 0 and spark.conf.get(key) == before
    text = b"".join(_bytes(tmp_path / "out")).decode()
    digest = {v: hashlib.sha256(v.encode()).hexdigest() for v in ("Ann", "Lee", "1, Road")}
    assert text == (
        "first_name,last_name,address,code\r\n"
        f"{digest['Ann']},{digest['Lee']},{digest['1, Road']},007\r\n,{digest['Lee']},,8\r\n"
    )
    with pytest.raises(AnalysisException):
        anonymize_csv_file(spark, str(tmp_path / "p.csv"), str(tmp_path / "none"), columns=["missing"])


def test_many_csv_files_in_one_job(spark, tmp_path):
    # Made-up people; the second file is read in several splits.
    source, out = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    (source / "a b.csv").write_text('code,Address,first_name,last_name\n7,"1, Road",Ann,\n   \n8,,"""Bo""",Lee,more\n')
    count = 120_000
    (source / "long.csv").write_text("first_name,last_name,address\n" + "".join(f"n{i},Lee,Road\n" for i in range(count)))
    (source / "other.csv").write_text("first_name,code\nAnn,7\n")
    tracker, before = spark.sparkContext.statusTracker(), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.sparkContext.setJobGroup("many-files", "")
    report = {r.file: r for r in anonymize_csv_files(spark, str(source), str(out), executor_memory="1m").collect()}
    jobs = len(tracker.getJobIdsForGroup("many-files"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {f: (r.rows, r.missing) for f, r in report.items()} == {
        "a b.csv": (2, []), "long.csv": (count, []), "other.csv": (0, ["address", "last_name"])
    }
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before and jobs < 40
    digest = lambda v: hashlib.sha256(v.encode()).hexdigest()
    assert b"".join(_bytes(out / "csv" / "file=a b.csv" / "part=0")).decode() == (
        f"code,Address,first_name,last_name\r\n7,{digest('1, Road')},{digest('Ann')},\r\n8,,{digest(chr(34) + 'Bo' + chr(34))},{digest('Lee')}\r\n"
    )
    parts = sorted((out / "csv" / "file=long.csv").iterdir(), key=lambda p: int(p.name[5:]))
    texts = [b"".join(_bytes(p)).decode().splitlines() for p in parts]
    assert len(parts) > 1 and all(t[0] == "first_name,last_name,address" for t in texts)
    assert [line[:64] for t in texts for line in t[1:]] == [digest(f"n{i}") for i in range(count)]
    assert sorted(p.name for p in (out / "csv").glob("file=*")) == ["file=a b.csv", "file=long.csv"]
