"""Payroll totals, roster lines and people tables against plain-Python rules."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flatspark.plans import exports, fixed_width_jobs, payroll, people_jobs, people_tables, privacy, reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _payroll(spark, folder):
    ids = {r.file_id for r in spark.read.parquet(f"{folder}/landed_files.parquet").filter("layout_id = 3").collect()}
    lines = defaultdict(dict)
    for r in fixed_width_jobs.fixed_width_scan(spark, folder).collect():
        if r.file_id in ids:
            lines[r.file_id, r.line_no][r.field_name] = r.value
    return lines


def test_payroll(spark, folder, tmp_path):
    lines = _payroll(spark, folder)
    again = {r.file_id for r in reports.redelivered_files(spark, folder).collect()}
    want = defaultdict(lambda: [0, set(), Decimal(0)])
    for (file_id, _), v in lines.items():
        try:
            day = date.fromisoformat(v["pay_date"]) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v["pay_date"]) else None
        except ValueError:
            day = None
        readable = day and re.fullmatch(r"-?[0-9]+\.[0-9]{2}", v["amount"]) and re.fullmatch("[A-Z]{3}", v["currency"])
        if readable and file_id not in again:
            total = want[day.replace(day=1), v["currency"]]
            total[0] += 1
            total[1] |= {v["emp_no"]} - {""}
            total[2] += Decimal(v["amount"])
    got = {(r.month, r.currency): (r.payments, r.employees, r.total)
           for r in payroll.payroll_month_totals(spark, folder, str(tmp_path / "a")).collect()}
    assert got == {k: (n, len(e), t) for k, (n, e, t) in want.items()} and got

    rows = payroll.payroll_to_roster_layout(spark, folder, str(tmp_path / "b")).collect()
    assert len(rows) == len(lines)
    for r in rows:
        v = lines[r.file_id, r.line_no]
        parts = [(v["emp_no"], 9), (v["first_name"], 15), (v["last_name"], 20), (v["address"], 30), ("None", 4), ("None", 10)]
        assert r.line == "".join(text[:w].ljust(w) for text, w in parts)
        names = ("member_id", "first_name", "last_name", "address", "region", "joined")
        assert r.cut_fields == [n for n, (text, w) in zip(names, parts) if len(text) > w]


def test_person_history_ends_in_the_current_record(spark, folder, tmp_path):
    versions = defaultdict(list)
    for r in people_tables.person_history(spark, folder).collect():
        versions[r.person_id].append(r)
    current = people_jobs.person_upsert(spark, folder, str(tmp_path / "p")).collect()
    assert {r.person_id for r in current} == set(versions)
    people = people_jobs._valid_with_files(people_jobs.plan_people(people_jobs.Landing(spark, folder)))
    states = defaultdict(dict)
    hashed = people_jobs.hash_personal(people)
    for r in sorted(hashed.collect(), key=lambda r: (r.received_at, r.file_id, r.line_no)):
        states[r.person_id][r.updated_at] = tuple(r[c] for c in people_jobs.CURRENT_COLUMNS)
    for person, by_time in states.items():
        want = []
        for when, state in sorted(by_time.items()):
            if not want or want[-1][1] != state:
                want.append((when, state))
        got = sorted(versions[person], key=lambda r: r.version)
        assert [r.version for r in got] == list(range(1, len(want) + 1))
        assert [(r.valid_from, tuple(r[c] for c in people_jobs.CURRENT_COLUMNS)) for r in got] == want
        assert [r.valid_to for r in got] == [w for w, _ in want[1:]] + [None]


def test_release_has_k_persons_in_every_group(spark, folder, tmp_path):
    out = str(tmp_path)
    rows = people_tables.people_k_anonymous_release(spark, folder, 5, out).collect()
    assert min(Counter((r.level, r.born, r.region) for r in rows).values()) >= 5
    withheld = spark.read.json(f"{out}/withheld").first().withheld
    assert len(rows) + withheld == people_jobs.person_upsert(spark, folder, f"{out}/p").count()
    assert {r.level for r in rows} <= {1, 2, 3} and all((r.region == "*") == (r.level == 3) for r in rows)


def test_typed_people(spark, folder, tmp_path):
    text = {(r.file_id, r.line_no): r for r in people_jobs.person_csv_scan(spark, folder).collect()}
    typed = people_tables.people_typed_table(spark, folder, str(tmp_path)).collect()
    assert len(typed) == len(text) or folder.endswith("odd")
    for r in typed:
        raw = text[r.file_id, r.line_no]
        for c in people_tables.TYPED_COLUMNS:
            assert (c in r.unreadable) == (raw[c] is not None and r[c] is None)
        if r.balance is not None:
            assert r.balance == Decimal(raw.balance.strip(" "))
        if r.updated_at is not None:
            assert r.updated_at == datetime.fromisoformat(raw.updated_at.strip(" "))


def test_times_skipped_by_daylight_saving_stay(spark):
    skipped = "2026-03-08 02:30:00"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        one = spark.range(1).select(F.lit(skipped).cast("timestamp_ntz").alias("ts"))
        events = one.selectExpr("1L event_id", "ts", "2L user_id", "'a' event_type", "0.5D value", "'x' props")
        assert exports.events_records(events).first().csv_record == f"1,{skipped}.000000,2,a,0.500000,x"
        people = spark.createDataFrame([("7", skipped)], "person_id string, updated_at string")
        assert people_jobs.valid_people(people).first().updated_at == datetime(2026, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_events_file_keeps_line_breaks(spark, tmp_path):
    events = spark.sql("SELECT 1L event_id, timestamp_ntz'2026-01-01' ts, 2L user_id, 'a' event_type, 1D value, 'x\\ny' props")
    events.write.parquet(str(tmp_path / "events.parquet"))
    exports.events_csv_export(spark, str(tmp_path), str(tmp_path / "out"))
    parts = sorted((tmp_path / "out" / "csv").glob("part-*"))
    assert b"".join(p.read_bytes() for p in parts) == (
        b'event_id,ts,user_id,event_type,value,props\r\n1,2026-01-01 00:00:00.000000,2,a,1.000000,"x\ny"\r\n'
    )


def test_history_keeps_digests_as_bytes_until_the_end(spark, sf001, monkeypatch):
    sorted_frames, original = [], people_tables.prior_in_group

    def seen(df, *args):
        sorted_frames.append(df)
        return original(df, *args)

    monkeypatch.setattr(people_tables, "prior_in_group", seen)
    first = people_tables.person_history(spark, sf001).where("first_name IS NOT NULL").first()
    assert len(first.first_name) == 64 and first.first_name == first.first_name.lower()
    for df in sorted_frames:
        types = {f.name: f.dataType.typeName() for f in df.schema["state"].dataType}
        assert {types[c] for c in ("first_name", "last_name", "address")} == {"binary"}


def test_only_shared_addresses_link_persons(spark):
    # made-up persons
    pairs = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, None), (6, None)]
    links = privacy.shared_addresses(spark.createDataFrame(pairs, "person_id long, email string"))
    assert sorted(map(tuple, links.collect())) == [(1, 1), (2, 1), (2, 2), (3, 2)]
