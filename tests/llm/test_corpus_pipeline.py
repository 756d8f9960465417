"""The corpus pipeline keeps clean documents and drops what each stage should."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    items = [r.text for r in spark.read.parquet(f"{mid_dir}/benchmark.parquet").collect()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, mid_dir), "test")
        left = {r.doc_id: r.text for r in docs.collect()}
        assert sorted(docs.columns) == sorted(columns) and left.items() <= kept.items()
        gone = {i: t for i, t in kept.items() if i not in left}
        if name == "language":
            assert not any(any(c.isalpha() for c in t or "") for t in gone.values())
        elif name == "exact duplicates":
            assert len(set(left.values())) == len(left) and set(left.values()) == set(kept.values())
        elif name == "benchmark leaks":
            assert gone and not any(i in t for i in items for t in left.values())
        kept = left
    assert 700 < len(kept) < 1000
    batches = corpus_pipeline.in_batches(spark, docs, mid_dir)
    assert {r.doc_id for r in batches.collect()} == set(kept)


def test_documents_without_labels_stay(spark):
    texts = ["A clean text.", "Ünd nöch einer", "漢字", None, "", "12 + 3 = 15!"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
