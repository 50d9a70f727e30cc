"""Generated records: shapes, ranges and independence from partitioning."""

import re

from pyspark.sql import functions as F

from flatspark.functions.generators import exact_share, scattered
from flatspark.plans import generation, people_jobs


def test_ten_field_records_are_reproducible(spark, data_root, tmp_out):
    folder = f"{data_root}/sf0.01"
    rows = generation.generate_round_trip(spark, folder, output_dir=f"{tmp_out}/a").collect()
    reqs = spark.read.parquet(f"{folder}/run_requests.parquet").filter("job_name = 'generate_round_trip'").collect()
    want_n = {r.request_id: max(r.num_records or 0, 0) for r in reqs}
    got_n = {}
    for r in rows:
        got_n[r.request_id] = got_n.get(r.request_id, 0) + 1
        assert 10000 <= int(r.f1) <= 99999 and 100 <= int(r.f3) <= 999 and 1000000 <= int(r.f6) <= 9999999
        assert re.fullmatch(r"[a-z]{1,12}", r.f2) and re.fullmatch(r"[A-Z]{2}", r.f4)
        assert len(r.f5) <= 13 and len(r.f7) <= 10 and len(r.f8) <= 10 and len(r.f9) <= 20 and len(r.f10) <= 13
    assert got_n == {k: v for k, v in want_n.items() if v > 0}
    assert sorted(r.record_no for r in rows if r.request_id == rows[0].request_id) == list(range(got_n[rows[0].request_id]))
    # same (seed, N) give the same records whatever the partitioning
    reqs_df = spark.read.parquet(f"{folder}/run_requests.parquet").filter("job_name = 'generate_round_trip'")
    a = generation.generate_records(reqs_df.repartition(1)).drop("request_id")
    b = generation.generate_records(reqs_df.repartition(7)).drop("request_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_synthetic_people_shapes_and_null_shares(spark, data_root):
    folder = f"{data_root}/sf0.01"
    syn = generation.synthetic_people(spark, folder, seed=7)
    real = people_jobs.person_csv_scan(spark, folder)
    n_real, n_syn = real.count(), syn.count()
    assert n_syn == n_real
    for c in syn.columns:
        share_real = real.filter(F.col(c).isNull()).count() / n_real
        share_syn = syn.filter(F.col(c).isNull()).count() / n_syn
        assert abs(share_real - share_syn) <= 0.02, c
    rows = syn.collect()
    assert len({r.person_id for r in rows if r.person_id is not None}) == len([r for r in rows if r.person_id is not None])
    for r in rows:
        for v in r:
            assert v is None or not any(ch in v for ch in '\r\n"')
        assert r.first_name is None or r.first_name.isalpha()
        assert r.email is None or r.email.count("@") == 1
        assert r.birth_date is None or 1900 <= int(r.birth_date[:4]) <= 2026
        assert r.status is None or r.status in ("active", "inactive", "closed")
        assert r.region_code is None or re.fullmatch(r"R[0-9]{3}", r.region_code)
        assert r.balance is None or re.fullmatch(r"-?[0-9]+\.[0-9]{2}", r.balance)
    again = generation.synthetic_people(spark, folder, seed=7)
    assert syn.exceptAll(again).count() == 0


def test_scattered_numbers_and_exact_shares(spark):
    for count in (1, 2, 3, 100, 4097):
        i = F.col("id")
        chosen = [exact_share(i, count, count // 3, salt).alias(f"c{salt}") for salt in range(13)]
        rows = spark.range(count).select(scattered(F.lit(5), i, count).alias("n"), *chosen).collect()
        numbers = [r.n for r in rows]
        assert len(set(numbers)) == count and 0 <= min(numbers) and max(numbers) < max(4, 16 * count)
        assert all(sum(r[f"c{salt}"] for r in rows) == count // 3 for salt in range(13))
    rising = sum(b > a for a, b in zip(numbers, numbers[1:])) / count
    assert 0.45 < rising < 0.55
    halves = [sum(r.c3 for r in half) / len(half) for half in (rows[:2000], rows[2000:])]
    assert abs(halves[0] - halves[1]) < 0.02


def test_records_are_made_in_the_order_of_their_file(spark):
    # so that writing them needs neither a shuffle of whole records nor a second round of making them
    requests = spark.createDataFrame([(2, 5, 45_000), (1, None, 25_000)], "request_id long, seed long, num_records long")
    places = generation.generate_records(requests).select("request_id", "record_no", F.spark_partition_id().alias("part"))
    key = F.struct("request_id", "record_no")
    ranges = places.groupBy("part").agg(F.min(key).alias("first"), F.max(key).alias("last"), F.count("*").alias("n")).orderBy("part").collect()
    assert len(ranges) > 3 and sum(r.n for r in ranges) == 70_000
    assert all(tuple(a.last) < tuple(b.first) for a, b in zip(ranges, ranges[1:]))
