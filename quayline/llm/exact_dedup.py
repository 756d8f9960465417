"""Exact deduplication of documents by content hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.sources.tables import read_table


def content_hash(text: Column) -> Column:
    """The 128-bit hash by which equal texts are brought together."""
    return F.unhex(F.md5(text))


def exact_duplicates(documents: DataFrame, keep: str = "smallest", hash_of=content_hash) -> DataFrame:
    """Decide for every document which copy of its text stays.

    Rows meet by a 128-bit hash of the text.  The text itself is part of the
    grouping key, so the bytes are compared inside each hash group and texts
    that merely collide stay apart.  Each task first folds its own copies into
    one row, so a text that fills a third of the table is no load on anyone.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Texts are equal when they are the same without any normalization; null
    counts as empty.  ``keep`` names the ``smallest`` or ``largest`` doc_id as
    the one that stays; rows that repeat it are all marked as kept.

    Returns a row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  An empty table gives no rows.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .select("doc_id", "text", hash_of(F.col("text")).alias("hash"))
    sha = F.sha2("text", 256)
    groups = rows.groupBy("hash", "text").agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size")) \
        .select("hash", sha.alias("text_sha256"), "keep_id", "group_size")
    return rows.select("doc_id", "hash", sha.alias("text_sha256")).join(groups, ["hash", "text_sha256"]) \
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                "text_sha256")


def latest_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of equal documents, of which the one with the largest doc_id stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


LATEST_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW g AS (PARTITION BY coalesce(text, ''))
"""
