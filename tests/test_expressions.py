"""Column expressions on small hand-built rows, checked against plain Python."""

from pyspark.sql import functions as F

from flatspark.functions.charset import cp1252_encodable, decode_cp1252, decode_line, encode_cp1252
from flatspark.functions.csv import csv_record, csv_record_from_array, csv_tokens, csv_values, has_unclosed_quote
from flatspark.functions.hashing import sha256_hex
from flatspark.functions.text import WHITESPACE, pad_right, strip_ws
from flatspark.operators.fixed_width import split_fields


def test_whitespace_matches_python(spark):
    samples = ["  a b ", "\t1 ", "　x ", "", "\x1cq\x1f", "no"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == [s.strip() for s in samples]
    assert len(WHITESPACE) == 29


def test_pad_never_truncates(spark):
    df = spark.createDataFrame([("ab",), ("abcdef",), ("",)], "s string")
    assert [r[0] for r in df.select(pad_right("s", 4)).collect()] == ["ab  ", "abcdef", "    "]


def test_cp1252_decode_and_errors(spark):
    rows = [
        (bytearray(b"1  caf\xe9 \x80 "), "windows-1252"),
        (bytearray(b"\t1\xa0a b  Z "), "windows-1252"),
        (bytearray(b"bad\x81"), "windows-1252"),
        (bytearray("ok€".encode()), "utf-8"),
        (bytearray(b"\xff\xfe"), "utf-8"),
    ]
    df = spark.createDataFrame(rows, "raw binary, cs string")
    text, ok = decode_line(F.col("raw"), F.col("cs"))
    got = df.select(text.alias("t"), ok.alias("ok")).collect()
    for (raw, cs), r in zip(rows, got):
        try:
            want = bytes(raw).decode("cp1252" if cs == "windows-1252" else "utf-8")
        except UnicodeDecodeError:
            want = None
        assert r["t"] == want
        assert r["ok"] == (want is not None)


def test_cp1252_encode_round_trip(spark):
    # every defined Windows-1252 character except CR and LF
    chars = "".join(bytes([b]).decode("cp1252") for b in range(256) if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D, 10, 13))
    df = spark.createDataFrame([(chars,), ("中",)], "s string")
    ok = cp1252_encodable(F.col("s"))
    r = df.select(ok.alias("ok"), F.when(ok, encode_cp1252(F.col("s"))).alias("b")).collect()
    assert r[0]["ok"] and bytes(r[0]["b"]) == chars.encode("cp1252")
    assert not r[1]["ok"]


def test_csv_records_minimal_quoting(spark):
    df = spark.createDataFrame([('a"b', "x,y", ""), ("#c", "b\\s", " p "), ("", "", ""), (None, "l\nf", "r\rx")], "a string, b string, c string")
    got = [r[0] for r in df.select(csv_record(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == ['"a""b","x,y",', "#c,b\\s, p ", ",,", ',"l\nf","r\rx"']
    one = spark.createDataFrame([([""],), (["a"],)], "f array<string>")
    assert [r[0] for r in one.select(csv_record_from_array(F.col("f"))).collect()] == ['""', "a"]


def test_csv_split_quotes_and_escapes(spark):
    # made-up people lines for the test
    lines = [
        '1,Ann,"12 Main St, Apt 4",x',
        '2,"Bo ""B"" Lee",\\"raw,',
        '3,"Cy \\"C\\" Doe",z',
        '4,"never closes, at all',
        ",,",
    ]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    t = csv_tokens(F.col("line"))
    got = df.select(csv_values(t).alias("v"), has_unclosed_quote(t).alias("u")).collect()
    assert got[0]["v"] == ["1", "Ann", "12 Main St, Apt 4", "x"]
    assert got[1]["v"] == ["2", 'Bo "B" Lee', '\\"raw', None]
    assert got[2]["v"] == ["3", 'Cy "C" Doe', "z"]
    assert got[3]["v"] == ["4", "never closes, at all"] and got[3]["u"]
    assert got[4]["v"] == [None, None, None] and not got[4]["u"]


def test_sha256_digests(spark):
    df = spark.createDataFrame([("abc",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(sha256_hex("s")).collect()]
    assert got == [
        "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad",
        "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855",
        None,
    ]


def test_a_line_is_decoded_once_however_many_fields_it_has(spark, capsys):
    row = spark.createDataFrame([(b" a\xe4\x80 b,c ", [1, 5], [4, 5])], "raw binary, starts array<int>, widths array<int>")
    cut = row.withColumn("text", decode_cp1252(F.col("raw"))).select(split_fields(F.col("text"), F.col("starts"), F.col("widths")).alias("f"))
    assert cut.first().f == ["aä€", "b,c"]
    cut.explain()
    assert "substring(lambda" in (plan := capsys.readouterr().out) and "substring(CASE" not in plan
