"""Every stage of the corpus pipeline on a small table with nulls, repeated rows and clashing columns, all made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, size long, kept string, _rest string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    draw = random.Random(6)
    word = lambda: "".join(draw.choice(["ta", "ri", "mo", "el", "an"]) for _ in range(3))
    text = lambda: " ".join(word() for _ in range(60))
    texts = [text() for _ in range(60)]
    item = " ".join(word() for _ in range(20))
    texts[1] = texts[0]
    texts[2] = f"{texts[2]} {item} {texts[3]}"
    texts[4] += " password = Zk83hTq0PlmX"
    rows = [(i, t, "en", f"s{i % 3}", len(t), "mine", 7, "x", "y") for i, t in enumerate(texts)]
    rows += [rows[9], (None, text(), None, None, None, None, None, None, None), (99, None, None, "s1", 0, None, None, None, None)]
    rows.append((98, "", "en", None, 0, None, None, None, None))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(5, 55)] + [(None, 1, 0), (7, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", STAGES)
def test_stage(spark, tables, name):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = STAGES[name](spark, docs, tables)
    rows = out.collect()
    ids = [r.doc_id for r in rows]
    if name == "mixing to target weights":
        assert sorted(out.columns) == sorted(docs.columns) and {r["copy"] for r in rows} <= {1, 2, 3}
    else:
        assert out.schema.names == docs.schema.names and {r["copy"] for r in rows if r.doc_id in range(60)} == {"mine"}
    if name == "quality classifier":
        assert 99 not in ids and 98 not in ids and len(ids) >= 55
    if name == "n-gram Jaccard join":
        assert 0 in ids and 1 not in ids and ids.count(9) == 1 and None in ids and 99 in ids
    if name == "benchmark decontamination":
        assert 2 not in ids and len(ids) == docs.count() - 1
    if name == "secret scans":
        changed = next(r for r in rows if r.doc_id == 4)
        assert changed.text.endswith("password = [SECRET]") and changed.n_chars == len(changed.text) and len(ids) == docs.count()
    assert STAGES[name](spark, docs.where(F.lit(False)), tables).collect() == []
