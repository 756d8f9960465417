"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from quayline.llm.language_id import fit, identified, languages_held_out


def test_held_out_accuracy(spark, mid_dir):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    rows = languages_held_out(spark, mid_dir).collect()
    assert len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)


def test_odd_texts_and_many_languages(spark):
    words = {f"l{i}": chr(97 + i % 26) + chr(97 + i // 26) + "q" for i in range(30)}  # made-up languages
    rows = [(i, f"{w} {w}x {w}y {w} {w}x {w}y", lang) for i, (lang, w) in enumerate(words.items())] + \
        [(90, None, "l1"), (91, "", "l1"), (92, "12 + 3 = 15!", "l1"), (93, "aaq aaqx " * 200_000, None), (94, "½² ①", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identified(table, fit(table), F.col("doc_id")).collect()}
    assert [got[i] for i in range(30)] == list(words)
    assert [got[i] for i in range(90, 95)] == ["und", "und", "und", "l0", "und"]
    empty = table.limit(0)
    assert identified(empty, fit(empty), F.col("doc_id")).collect() == []
    assert {r.lang_pred for r in identified(table, fit(empty), F.col("doc_id")).collect()} == {"und"}
