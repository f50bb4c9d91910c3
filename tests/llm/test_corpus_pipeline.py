"""The corpus pipeline, stage by stage, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(9)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(40, 80))) + "."
    texts = {k: text() for k in range(300)}
    texts |= {k: texts[k].upper() + "!!! $$$" for k in range(0, 60, 3)}
    texts |= {301: texts[1], 302: texts[2] + " end", 303: texts[4] + " password=abcdefgh123"}  # a copy, a near copy, a made-up secret
    spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, int(k % 3 != 0 or k >= 60), 0) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    bad = set(range(0, 60, 3))
    assert len(bad & kept[0].keys()) <= 1 and len(kept[0].keys() | bad) >= 300
    assert 1 not in kept[1] and 301 in kept[1]
    assert 2 in kept[2] and 302 not in kept[2] and 303 not in kept[2]
    assert kept[3].keys() == kept[2].keys()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept[3].keys()


def test_copies_with_missing_or_repeated_ids(spark, tmp_path):
    words = [f"word{k}" for k in range(90)]
    a, b, c, d = (" ".join(words[k : k + 20]) for k in (0, 20, 40, 60))
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    kept = lambda stage, rows: sorted(((r.doc_id, r.text) for r in stage(spark, table(rows), str(tmp_path)).collect()), key=str)
    rows = [(1, a), (1, a), (None, b), (None, b), (3, c), (4, c), (3, d), (None, c)]
    assert kept(corpus_pipeline.drop_exact_copies, rows) == sorted([(1, a), (None, b), (4, c), (3, d)], key=str)
    near = [(1, a), (1, a + " end"), (None, b), (None, b + " end"), (3, c), (4, c + " end"), (4, d), (None, c)]
    found = kept(corpus_pipeline.drop_near_copies, near)
    assert len(found) == 4 and {(3, c), (4, d)} < set(found) and {i for i, _ in found} == {1, None, 3, 4}


def test_texts_without_copies_are_not_shuffled(spark, tmp_path):
    texts = [" ".join(f"word{n + k}" for k in range(20)) for n in range(0, 400, 20)]
    docs = spark.createDataFrame([*enumerate(texts), (20, texts[3]), (21, texts[5] + " end")], "doc_id long, text string")
    for stage, dropped in ((corpus_pipeline.drop_exact_copies, {3}), (corpus_pipeline.drop_near_copies, {20, 21})):
        kept = stage(spark, docs, str(tmp_path))
        assert {r.doc_id for r in kept.collect()} == set(range(22)) - dropped
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
