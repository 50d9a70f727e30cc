"""Piecewise running values against a plain-Python scan, with a hot group."""

import random

from pyspark.sql import functions as F

from flatspark.operators.ordering import prior_in_group


def test_prior_in_group_with_hot_group(spark):
    rnd = random.Random(5)
    rows = [("hot", i, rnd.randint(0, 10_000)) for i in range(3000)]
    rows += [(f"g{i % 40}", i, rnd.randint(0, 10_000)) for i in range(3000, 4000)]
    rows += [("solo", 99_999, 1)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, t long, v long").repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got_max = {r.t: r.prior for r in prior_in_group(df, ["g"], ["t"], "v", "max").collect()}
        got_last = {r.t: r.prior for r in prior_in_group(df, ["g"], ["t"], "v", "last").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    by_group = {}
    for g, t, v in sorted(rows, key=lambda x: (x[0], x[1])):
        by_group.setdefault(g, []).append((t, v))
    want_max, want_last = {}, {}
    for seq in by_group.values():
        best, prev = None, None
        for t, v in seq:
            want_max[t], want_last[t] = best, prev
            best = v if best is None else max(best, v)
            prev = v
    assert got_max == want_max
    assert got_last == want_last


def test_link_components_long_chain(spark, tmp_path):
    """A chain of persons linked pairwise by emails collapses to one component."""
    import datetime as dt

    from flatspark.plans import privacy

    folder = str(tmp_path / "tables")
    n = 60
    # made-up deliveries for the test: person i shares an email with person i + 1
    header = "person_id,first_name,last_name,address,email,phone,birth_date,region_code,signup_ts,balance,status,updated_at"
    lines = [(1, 1, header)]
    for i in range(n):
        lines.append((1, 2 * i + 2, f"{1000 + i},A,B,,link{i}@example.test,,,,,,,2026-01-01 00:00:00"))
        lines.append((1, 2 * i + 3, f"{1000 + i + 1},A,B,,link{i}@example.test,,,,,,,2026-01-01 00:00:00"))
    lines.append((1, 2 * n + 2, "5000,C,D,,alone@example.test,,,,,,,2026-01-01 00:00:00"))
    spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string").write.parquet(f"{folder}/person_lines.parquet")
    spark.createDataFrame(
        [(1, "landing/x/a.csv", "csv", None, "crm", dt.date(2026, 1, 1), dt.datetime(2026, 1, 2))],
        "file_id bigint, path string, file_format string, layout_id bigint, source_system string, "
        "business_date date, received_at timestamp_ntz",
    ).write.parquet(f"{folder}/landed_files.parquet")
    got = {r.person_id: (r.component, r.size) for r in privacy.person_link_components(spark, folder).collect()}
    assert got[5000] == (5000, 1)
    assert {got[1000 + i] for i in range(n + 1)} == {(1000, n + 1)}


def test_pieces_of_a_wide_frame_stay_consistent(spark):
    rows = spark.range(500_000).selectExpr(
        "id % 3 AS g", "id AS t", "hash(id) AS v", "repeat(sha1(string(id)), 3) AS padding"
    ).repartition(7)
    found = prior_in_group(rows, ["g"], ["t"], "t", "last")
    assert found.filter("NOT (prior <=> IF(t < 3, NULL, t - 3))").isEmpty()
    summed = prior_in_group(rows.withColumn("one", F.lit(1)), ["g"], ["t"], "one", "sum")
    assert summed.filter("NOT (coalesce(prior, 0) <=> floor(t / 3))").isEmpty()
