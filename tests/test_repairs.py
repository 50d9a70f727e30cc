"""Records broken over lines, against a plain reading of the same lines; shifted lines that were planted."""

import glob
import random

import pytest
from pyspark.sql import functions as F

from flatspark.plans import repairs


def records_by_hand(lines):
    """``(line_no, last_line_no, fields)`` of numbered lines; fields are None if a quoted value never closes."""
    out, at = [], 0
    while at < len(lines):
        begun, text, fields = at, lines[at][1], []
        pos = 0
        while True:
            if text[pos : pos + 1] == '"':
                value, pos, closed = "", pos + 1, False
                while not closed:
                    if pos >= len(text):
                        if at + 1 == len(lines) or lines[at + 1][1].split(",")[0].isascii() and lines[at + 1][1].split(",")[0].isdigit() and "," in lines[at + 1][1]:
                            break
                        at += 1
                        text, pos, value = lines[at][1], 0, value + "\n"
                    elif text[pos : pos + 2] in ('""', '\\"'):
                        value, pos = value + '"', pos + 2
                    elif text[pos] == '"':
                        pos, closed = pos + 1, True
                    else:
                        value, pos = value + text[pos], pos + 1
                if not closed:
                    fields = None
                    break
            else:
                value = ""
            end = text.find(",", pos)
            fields.append(value + text[pos : len(text) if end < 0 else end])
            if end < 0:
                break
            pos = end + 1
        out.append((lines[begun][0], lines[at][0], fields))
        at += 1
    return out


def as_csv(fields):
    if fields is None:
        return None
    flat = [f.replace("\r\n", " ").replace("\n", " ").replace("\r", " ") for f in fields]
    quoted = ['"' + f.replace('"', '""') + '"' if any(c in f for c in ',"') else f for f in flat]
    return '""' if flat == [""] else ",".join(quoted)


def check(spark, folder, out):
    got = {(r.file_id, r.line_no): (r.last_line_no, r.csv_record) for r in repairs.people_broken_record_repair(spark, folder, out).collect()}
    files = {r.file_id for r in spark.read.parquet(f"{folder}/landed_files.parquet").where("file_format = 'csv'").collect()}
    lines = {}
    for r in spark.read.parquet(f"{folder}/person_lines.parquet").where(F.col("line_no") > 1).orderBy("file_id", "line_no").collect():
        if r.file_id in files:
            lines.setdefault(r.file_id, []).append((r.line_no, r.line))
    expected = {(f, a): (b, as_csv(fields)) for f, rows in lines.items() for a, b, fields in records_by_hand(rows)}
    assert got == expected
    return got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_broken_records(spark, data_root, tmp_out, scale):
    got = check(spark, f"{data_root}/{scale}", tmp_out)
    assert any(last > line for (_, line), (last, _) in got.items())
    file_id = min(f for f, _ in got)
    (first, *_), = [sorted(glob.glob(f"{tmp_out}/csv/file_id={file_id}/part-*"))]
    assert open(first).readline().startswith("person_id,")


def test_made_up_broken_records(spark, tmp_path):
    draw = random.Random(8)
    pieces = ['"', '""', '\\"', ",", "a", "12,", "\\", " ", "x\r", "é"]
    rows = [(f, n, draw.choice(["", "7,", "8,"]) + "".join(draw.choice(pieces) for _ in range(draw.randint(0, 7)))) for f in (1, 2) for n in range(1, 1500)]
    spark.createDataFrame(rows, "file_id long, line_no long, line string").write.parquet(f"{tmp_path}/person_lines.parquet")
    files = spark.range(1, 3).selectExpr("id AS file_id", "'csv' AS file_format", "'s' AS source_system", "current_date() AS business_date", "current_timestamp() AS received_at")
    files.write.parquet(f"{tmp_path}/landed_files.parquet")
    check(spark, str(tmp_path), str(tmp_path / "out"))


def test_planted_shifts_are_named(spark):
    rows = [(i, f"{i:05d}ab   {i % 90 + 10:02d}Xy ") for i in range(200)]
    planted = [(900, "00900ab    long42Xy "), (901, "0090007ab   42Xy "), (902, "?" * 17)]
    lines = spark.createDataFrame(rows + planted, "line_no long, text string").selectExpr(
        "1L AS file_id", "line_no", "encode(text, 'UTF-8') AS raw", "text", "1L AS layout_id",
        "array(1, 6, 11, 13) AS starts", "array(5, 5, 2, 3) AS widths", "15 AS total_width",
    )
    got = {r.line_no: (r.excess, r.field_no, r.fields) for r in repairs.repair_shifted(lines).collect()}
    assert got == {900: (5, 2, ["00900", "ab    long", "42", "Xy"]), 901: (2, 1, ["0090007", "ab", "42", "Xy"]), 902: (2, None, None)}


def test_padding_is_no_part_of_a_form(spark):
    values = spark.createDataFrame([("Ab;",), ("Ab;  ",), (" b7 ",), ("   ",)], "v string")
    assert [r[0] for r in values.select(repairs.value_form(F.col("v"))).collect()] == ["upper-other", "upper-other", "space-digit", ""]
