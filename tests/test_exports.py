"""Fixed-width exports against their source rows."""

from collections import Counter

from flatspark.plans import exports


def test_lineitem_comes_back_as_written(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    back = exports.lineitem_fixed_width_round_trip(spark, folder, str(tmp_path)).collect()
    source = spark.read.parquet(f"{folder}/lineitem.parquet").collect()
    refused = spark.read.parquet(f"{tmp_path}/quarantine").count()
    assert len(back) + refused == len(source)
    keys = Counter((str(r.l_orderkey), str(r.l_linenumber), str(r.l_shipdate)[:10]) for r in source)
    assert not Counter((r.l_orderkey, r.l_linenumber, r.l_shipdate[:10]) for r in back) - keys


def test_documents_are_written_or_refused_with_a_reason(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = exports.documents_fixed_width_export(spark, folder, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        text = texts[r.doc_id]
        if "\n" in text or "\r" in text:
            assert (r.status, r.line) == ("newline", None)
        elif r.status == "ok":
            assert len(r.line) == 4036 and r.line[36:] == text.ljust(4000)
        else:
            assert r.line is None and (r.status == "unmappable" or len(text) > 4000)
