"""Operators that compare documents, vectors or pages with one another, against brute-force versions."""

import base64
import gzip
import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatspark.llm import components, jaccard_join, mixing, repeated_passages, vector_join, warc_archives

DOCS = "doc_id long, text string, source string"


def groups(n, links, ids):
    """Smallest id that each of ``n`` things reaches."""
    of = list(range(n))
    for _ in range(n):
        new = of[:]
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b], of[a], of[b])
        if new == of:
            break
        of = new
    least = {}
    for i, g in enumerate(of):
        least[g] = min(least.get(g, ids[i]), ids[i])
    return [least[g] for g in of]


def words(draw, n):
    return [f"w{draw.randint(0, 10**6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def similar_texts():
    draw = random.Random(5)
    base, other = words(draw, 90), words(draw, 60)
    texts = []
    for i in range(30):
        copy = base[:]
        copy[draw.randint(0, 89)] = "changed"
        texts.append(" ".join(copy))
    return [*texts, " ".join(base), " ".join(base).upper(), " ".join(other), " ".join(other[:30] + base[:30]), None, "", " ", "one two", "One  two", "one"]


def test_similar_documents(spark, similar_texts):
    sets = []
    for text in similar_texts:
        w = (text or "").lower().split()
        k = min(5, len(w))
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set())
    n = len(sets)
    links = [(a, b) for a in range(n) for b in range(a) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    count = Counter(x for link in links for x in link)
    ids = [100 - i for i in range(n)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in zip(ids, similar_texts)], DOCS).withColumn("kept", F.lit(1))
    expected = {i: (count[k], g) for k, (i, g) in enumerate(zip(ids, groups(n, links, ids)))}
    for block in (1024, 7):  # a group in one block, and in several
        got = jaccard_join.join_similar(docs, block=block).collect()
        assert {r["doc_id"]: (r["n_links"], r["group_id"]) for r in got} == expected
        assert all(r["kept"] == (r["doc_id"] == r["group_id"]) for r in got)
    assert jaccard_join.join_similar(docs.limit(0)).collect() == []


def test_repeated_and_missing_ids_keep_their_rows(spark):
    text = " ".join(words(random.Random(1), 50))
    docs = spark.createDataFrame([(1, text, "s"), (1, text, "s"), (None, text, "s"), (1, "quite another text", "s")], DOCS)
    got = sorted((r["doc_id"] or 0, r["n_links"]) for r in jaccard_join.join_similar(docs).collect())
    assert got == [(0, 2), (1, 0), (1, 2), (1, 2)]


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(900, 901), (5, None)], "a long, b long"))
    got = dict(components.connected_components(links).collect())
    assert got == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_similar_vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(12, 16))
    near = [list(map(float, base[i % 12] + draw.normal(size=16) * 0.12)) for i in range(300)]
    odd = [None, [], [0.0] * 16, [1.0, float("nan")] * 8, [1.0, None] * 8, [float("inf")] * 16, near[0], [1.0, 2.0], [2.0, 4.0], near[0]]
    vectors = [*near, *odd]
    good = [i for i, v in enumerate(vectors) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in good}
    links = [(a, b) for a in good for b in good if b < a and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.9]
    count = Counter(x for link in links for x in link)
    n = len(vectors)
    expected = {i: (count[i], g) for i, g in enumerate(groups(n, links, list(range(n))))}
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    for block in (4096, 16):
        got = vector_join.join_vectors(rows, block=block).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == expected
    assert vector_join.join_vectors(rows.limit(0)).collect() == []


def test_repeated_passages(spark):
    draw = random.Random(2)
    letters = lambda n: "".join(draw.choice("abcdefé ") for _ in range(n))
    shared = letters(90)
    texts = [letters(60) + shared + letters(30), shared + letters(50), letters(10) + shared[:45] + letters(5), "a" * 120, letters(200), None, "", shared[20:80], letters(30) * 3]
    texts.append(texts[4])
    size = 40
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated(docs, length=size, trigger=15).collect()}
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for k in range(len(d) - size + 1):
            if seen[d[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        assert bytes(got[i]["kept"]) == bytes(c for c, g in zip(d, gone) if not g)
        assert sum(s["end"] - s["start"] for s in got[i]["removed"]) == sum(gone)
        assert got[i]["text"] == texts[i]


def test_mix_meets_its_targets(spark):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randint(0, 40), draw.choice(["a", "b", "b", "b", "b", "b", "B", None])) for i in range(3000)] + [(1, None, "a"), (None, " ", "a")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("own"))).cache()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    targets, free, left = {}, set(order), float(sum(sizes.values()))
    while True:  # share, cap, and share the excess again
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        if not full:
            targets |= share
            break
        for s in full:
            targets[s] = 3 * sizes[s]
            left -= targets[s]
        free -= full
    got = mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most"))
    for r in got.collect():
        assert abs(r["t"] - targets[r["source"]]) < 1e-6
        assert abs(r["taken"] - r["t"]) <= 40 and r["most"] <= 3
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], DOCS).repartition(5))
    key = lambda df: sorted((r["doc_id"] or -1, r["copies"], r["size"]) for r in df.collect())
    assert key(again) == key(mixed)


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a", "<p>é</p>\r\n\r\n"), (2, None, None), (3, "http://c d", ""), (4, "http://a", "<p>é</p>\r\n\r\n"), (5, "u", "WARC/1.1\r\n\r\n\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    streams, archives = str(tmp_path / "streams"), str(tmp_path / "archives")
    warc_archives.write_archives(pages, streams, "2026-01-01T00:00:00Z")
    index = warc_archives.normalise_archives(spark, streams, archives).collect()
    got = {r["page_id"]: r for r in warc_archives.read_archives(spark, archives).collect()}
    held = {1: 4, 2: 3}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i]["payload_bytes"], got[i]["refers_to"]) == (len(payload), held.get(i))
        assert got[i]["payload"] == (b"" if i in held else payload)
    assert len(index) == len(rows)
    for entry in index:  # each record is a gzip member of its own
        data = (tmp_path / "archives" / entry["file"]).read_bytes()
        record = gzip.decompress(data[entry["offset"] : entry["offset"] + entry["length"]])
        assert record.startswith(b"WARC/1.1\r\n") and entry["record_id"].encode() in record


def test_repeated_ids_keep_each_payload(spark, tmp_path):
    # Ids 1 and 2 repeat with other html; some of it is a copy of page 9 or 8.
    pages = [(1, "u", "copy"), (1, "u", "own"), (9, "u", "copy"), (2, "u", "copy"), (2, "u", "other"), (8, "u", "other")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc_archives.write_archives(pages, f"{tmp_path}/a", "2026-01-01T00:00:00Z")
    got = [(r["page_id"], r["record_type"], r["refers_to"], bytes(r["payload"])) for r in warc_archives.read_archives(spark, f"{tmp_path}/a").collect()]
    assert sorted(got, key=str) == sorted([
        (1, "revisit", 9, b""), (1, "response", None, b"own"), (9, "response", None, b"copy"),
        (2, "revisit", 9, b""), (2, "revisit", 8, b""), (8, "response", None, b"other"),
    ], key=str)


def test_members_of_large_records_end_in_zero():
    record = bytes(2**24 + 5)
    data = warc_archives.member(record)
    assert data[-1] == 0 and gzip.decompress(data) == record
