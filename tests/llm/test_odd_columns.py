"""Columns whose names clash with the operators' own, and ids that several rows share."""

from __future__ import annotations

import corpus_pipeline
from tabsift.llm.close_vectors import close_vectors
from tabsift.llm.secret_scan import mask_secrets, scan_secrets

SECRET = "password = made-up-for-the-test"  # not a real credential


def test_secret_scan_keeps_all_columns(spark):
    names = ["doc_id", "text", "row", "_applies", "applies", "_row_key", "row_key", "a.b", "secret_spans"]
    rows = [(1, SECRET, "r", 2, "x", 3, 4, "dot", "old"), (2, None, "r", 2, "x", 3, 4, "dot", "old"), (2, None, "r", 2, "x", 3, 4, "dot", "old"), (3, SECRET, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, _applies int, applies string, _row_key long, row_key int, `a.b` string, secret_spans string")
    found, masked = scan_secrets(docs), mask_secrets(docs)
    assert found.columns == names == masked.columns
    key = lambda r: (r[0], str(r))
    assert [tuple(r)[:8] for r in sorted(found.collect(), key=key)] == [r[:8] for r in sorted(rows, key=key)]
    assert sorted((r.doc_id, len(r.secret_spans)) for r in found.collect()) == [(1, 1), (2, 0), (2, 0), (3, 1)]
    assert sorted((r.doc_id, r.text or "", r.secret_spans or "") for r in masked.collect()) == [(1, "[secret]", "old"), (2, "", "old"), (2, "", "old"), (3, "[secret]", "")]


def test_vectors_that_share_an_id(spark):
    rows = [(1, [1.0, 0.0], "a"), (1, [0.0, 1.0], "a"), (2, [0.0, 1.0], "a"), (None, [0.0, 1.0], "a"), (3, None, "a")]
    found = close_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert sorted((r.vec_id or 0, r.n_links) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 0)]


def test_pipeline_stages_keep_clashing_columns(spark, tmp_path):
    text = "a sentence of eight made up words here. "
    docs = spark.createDataFrame([(1, text * 3, "k1", 0.5, "g"), (2, text * 3, "k2", 0.5, "g"), (3, None, "k3", 0.5, "g"), (4, "", "k4", 0.5, "g")],
                                 "doc_id long, text string, _key string, _score double, `group` string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    exact = corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path))
    assert exact.columns == docs.columns and sorted(r["_key"] for r in exact.collect()) == ["k2", "k4"]
    near = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert near.columns == docs.columns and sorted(r["_key"] for r in near.collect()) == ["k1", "k3", "k4"]
    good = corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path))
    assert good.columns == docs.columns and {r["_score"] for r in good.collect()} <= {0.5}
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.limit(0).withColumn("n_chars", docs.doc_id), str(tmp_path)).count() == 0
