"""Discovery jobs: type inference, charset guesses, width proposals, personal columns."""

import pyarrow as pa
from pyspark.sql import functions as F

from flatspark.functions.charset import decode_cp037, decode_cp1252
from flatspark.operators import charsets
from flatspark.operators.boundaries import infer_fields
from flatspark.operators.fixed_width import fixed_width_files
from flatspark.operators.layouts import layout_catalog
from flatspark.plans import discovery
from flatspark.sources.tables import Landing


def test_csv_types(spark, sf001):
    rows = {r.column_name: r for r in discovery.csv_infer_schema(spark, sf001).collect()}
    assert rows["status"].inferred_type == "string"
    assert rows["first_name"].inferred_type == "string"
    for r in rows.values():
        counts = [r[f"{t}_values"] for t in discovery.INFERRED_TYPES[:-1]]
        assert all(c <= r["values"] for c in counts)
        if r.inferred_type in discovery.INFERRED_TYPES[:-1]:
            assert r[f"{r.inferred_type}_values"] == r["values"]


def test_charset_guesses(spark, sf001):
    rows = discovery.charset_detect(spark, sf001).collect()
    by_declared = {r.declared: r for r in rows}
    assert by_declared["cp037"].guessed == "cp037" and by_declared["cp037"].problem == "unsupported"
    assert all(r.problem in ("missing", "unsupported", "wrong") for r in rows)


def test_width_proposals_cover_lines(spark, sf001):
    for r in discovery.layout_infer_widths(spark, sf001).collect():
        assert sum(r.proposed_widths) == r.line_width
        assert r.field_starts[0] == 1 and all(w > 0 for w in r.proposed_widths)


def test_widths_of_known_layouts(spark, sf001):
    land = Landing(spark, sf001)
    files = fixed_width_files(land.landed_files, layout_catalog(land.layouts)).where("layout_id IN (2, 3, 6)")
    raw = F.col("raw")
    text = F.when(F.col("layout_id") == 6, decode_cp037(raw)).otherwise(decode_cp1252(raw))
    lines = land.fw_lines.join(files, "file_id").select("file_id", "line_no", text.alias("text"))
    found = infer_fields(lines).join(files.select("file_id", "layout_id"), "file_id").collect()
    known = {r.layout_id: [int(w) for w in r.offsets] for r in land.layouts.where("layout_id IN (2, 3, 6)").collect()}
    assert len(found) > 10 and all(r.widths == known[r.layout_id] for r in found)


def test_widths_despite_odd_lines(spark):
    # Made-up lines: a code, a left-aligned name, a right-aligned amount; some are blank, cut, shifted or very long.
    good = [f"{1000 + i}{'abcdefghijkl'[: 4 + i % 9]:<12}{10 ** (i % 5):>8}" for i in range(200)]
    odd = ["", "   ", good[0][:9], "x" + good[1], "y" * 5000]
    rows = [(1, n, t) for n, t in enumerate(good + odd, 1)] + [(2, 1, "")] + [(3, n, "7" * (n % 3 + 1)) for n in range(1, 10)]
    found = {r.file_id: r for r in infer_fields(spark.createDataFrame(rows, "file_id long, line_no long, text string")).collect()}
    assert found[1].widths == [4, 12, 8] and found[1].field_starts == [1, 5, 17] and found[1].width == 24
    assert set(found) == {1, 3} and found[3].widths == [3]
    assert infer_fields(spark.createDataFrame([], "file_id long, line_no long, text string")).count() == 0


def test_personal_columns(spark, sf001):
    rows = discovery.personal_column_detect(spark, sf001).collect()
    labelled = [r for r in rows if r.labelled_personal is not None]
    right = sum(1 for r in labelled if r.suggested == r.labelled_personal)
    assert right >= 0.9 * len(labelled)
    csv = {r.column_name: r.suggested for r in rows if r.source == "csv"}
    assert csv["first_name"] and csv["last_name"] and not csv["person_id"]


def test_inference_equals_the_readers(spark, tmp_path):
    columns = {
        "small": ["1", "-5", "007"], "large": ["1", "3000000000"], "huge": ["5", "99999999999999999999"],
        "huge_and_large": ["3000000000", "9999999999999999999", "1"], "too_huge": ["9" * 39, "1"], "grouped": ["1,204", "7"],
        "fraction": ["1.5", "2"], "power": ["1e3", "2"], "day": ["2024-02-29", "1999-12-31"], "no_day": ["2024-02-30"],
        "time": ["2024-02-29 10:11:12", "2024-02-28"], "zone": ["2024-02-29T10:11:12Z"], "flag": ["true", "FALSE"], "flags_and_numbers": ["true", "1"],
        "day_and_number": ["2024-02-29", "5"], "text": ["n/a", "1"], "empty": [None, None], "infinite": ["NaN", "1.0"], "half": ["12", "1.5", "9" * 20],
    }
    rows = [(name, v) for name, values in columns.items() for v in values * 3]
    got = {r.column_name: r.inferred_type for r in discovery.infer_types(spark.createDataFrame(rows, "column_name string, v string")).collect()}
    for name, values in columns.items():
        path = tmp_path / f"{name}.csv"
        path.write_text("".join(f'"{v}",x\n' if v else ",x\n" for v in values))
        expected = spark.read.csv(str(path), inferSchema=True).schema[0].dataType.simpleString()
        assert got.get(name, "string") == expected, name
    assert got["huge"] == "decimal(20,0)"


def test_charsets_of_files_without_their_label(spark, sf001):
    """Files are guessed from the characters of others only, and again after being written in another charset."""
    land = Landing(spark, sf001)
    files = fixed_width_files(land.landed_files, layout_catalog(land.layouts)).where("charset IS NOT NULL")
    lines = land.fw_lines.join(files.select("file_id", "charset"), "file_id")
    learned, unseen = lines.where("file_id % 2 = 0"), lines.where("file_id % 2 = 1").select("file_id", "raw")
    text = unseen.where("is_valid_utf8(cast(raw AS string))").select("file_id", decode_cp1252(F.col("raw")).alias("text"))
    told = {r.file_id: r.charset for r in files.collect()}
    got = charsets.guess_charsets(unseen, learned).collect()
    assert len(got) > 10 and all(r.guessed in (told[r.file_id], "ascii") for r in got)
    assert any(r.guessed == "utf-8" for r in got) and any(r.guessed == "windows-1252" for r in got)
    mainframe = text.where("octet_length(text) = length(text)").select("file_id", F.arrow_udf(to_cp037, "binary")("text").alias("raw"))
    assert {r.guessed for r in charsets.guess_charsets(mainframe, learned).collect()} == {"cp037"}


def to_cp037(texts):
    return pa.array([t.as_py().encode("cp037") for t in texts], pa.binary())
