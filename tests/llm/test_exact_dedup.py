"""Exact deduplication against SQL and with forced hash collisions."""

from __future__ import annotations

from pyspark.sql import functions as F

from quayline.llm.exact_dedup import LATEST_COPIES_SQL, exact_duplicates, latest_copies
from tests.oracle import assert_same_rows, duck


def test_same_as_sql(spark, small_dir):
    assert assert_same_rows(latest_copies(spark, small_dir), duck(small_dir), LATEST_COPIES_SQL) == 200


def test_odd_rows_and_collisions(spark):
    rows = [(1, "a", 9), (2, "a", 9), (3, None, 9), (4, "", 9), (5, "b", 9), (5, "b", 9), (6, "A", 9),
            (7, "x" * 300_000, 9), (8, "x" * 300_000, 9), (None, "a", 9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, keep_id int")
    for hash_of in ({}, {"hash_of": lambda text: F.unhex(F.md5(F.substring(text, 1, 0)))}):  # all texts collide
        got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(table, **hash_of).collect()}
        assert got == {(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False), (3, 3, 2, True), (4, 3, 2, False),
                       (5, 5, 2, True), (6, 6, 1, True), (7, 7, 2, True), (8, 7, 2, False)}
    assert exact_duplicates(table.limit(0)).collect() == []
