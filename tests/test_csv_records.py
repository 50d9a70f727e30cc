"""Records that span lines, read in many small splits, against Spark's own multi-line reader."""

import random

import pytest
from pyspark.sql import functions as F

from flatspark.sources.csv_records import ends_inside, read_csv_records
from flatspark.sources.delimited import read_csv


def test_open_quotes():
    assert ends_inside('a,"b', False) and not ends_inside('a,"b', True)
    assert not ends_inside('a,"b""c"', False) and not ends_inside('5" pipe,x', False)
    assert ends_inside("no quote", True) and ends_inside('still ""quoted""', True)
    assert not ends_inside('done",x', True) and ends_inside('done","again', True)
    assert not ends_inside('"a"b "c,d', False)


def made_up_file(draw, end, rows=400):
    """Made-up records whose quoted values hold commas, quotes, line breaks and what looks like records."""
    pieces = ["x", ",", '""', end, "12,y", " ", "é", f'{end}3,""z""{end}']
    value = lambda: draw.choice([
        "plain", "", '5" pipe', str(draw.randint(0, 999)), '"' + "".join(draw.choice(pieces) for _ in range(draw.randint(0, 9))) + '"'
    ])
    lines = ["id,first,second"] + [f"{i},{value()},{value()}" for i in range(rows)]
    lines.insert(50, "")
    return end.join(lines) + draw.choice(["", end])


@pytest.mark.parametrize("split", [64, 1000, 1 << 20])
def test_equals_whole_file_reader(spark, tmp_path, split):
    draw = random.Random(split)
    for n, end in enumerate(["\n", "\r\n", "\n"]):
        (tmp_path / f"f{n}.csv").write_bytes(made_up_file(draw, end).encode())
    long_value = "line\n" * 200  # crosses many splits
    (tmp_path / "long.csv").write_text(f'id,first,second\n1,"{long_value}",b\n2,c,d\n')
    options = {"header": True, "escape": '"', "multiLine": True}
    expected = sorted(map(tuple, spark.read.options(**options).csv(str(tmp_path)).collect()), key=repr)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    try:
        got = read_csv(spark, str(tmp_path), multi_line=True)
        assert got.columns == ["id", "first", "second"]
        assert sorted(map(tuple, got.collect()), key=repr) == expected
        splits = read_csv_records(spark, str(tmp_path)).select(F.countDistinct("file_path", "block_start")).first()[0]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert splits > 20 or split > 1000
