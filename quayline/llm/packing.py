"""Packing of documents into padded batches of a fixed token budget."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm.numbering import numbered
from quayline.llm.storage import written
from quayline.sources.tables import read_table

# Lengths keep this many leading binary digits, rounded up, so the histogram
# has at most 128 bins for each doubling of the length.
DIGITS = 8


def words(text: Column) -> Column:
    """The number of white-space separated words; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _rounded(length: Column) -> Column:
    step = F.pow(F.lit(2), F.greatest(F.length(F.bin(length)) - DIGITS, F.lit(0))).cast("long")
    return F.ceil(length / step).cast("long") * step


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bucket lengths that pad the least, by dynamic programming.

    ``lengths`` ascend; ``counts`` are their numbers of rows.  With ``cost[j]``
    the least padding of the first j lengths in k buckets, one more bucket may
    begin after any earlier length i and pads its rows to the last length.
    """
    rows = np.concatenate(([0], np.cumsum(counts, dtype=np.float64)))
    tokens = np.concatenate(([0], np.cumsum(counts * lengths.astype(np.float64))))
    n = len(lengths)
    cost = np.full(n + 1, np.inf)
    cost[0], choices = 0, []
    for _ in range(min(buckets, n)):
        after, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        after[0] = 0
        for j in range(1, n + 1):
            padded = cost[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            choice[j] = np.argmin(padded)
            after[j] = padded[choice[j]]
        choices.append(choice)
        cost = after
    bounds, j = [], n
    for choice in reversed(choices):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = int(choice[j])
    return sorted(bounds)


def packed(documents: DataFrame, length: Column | None = None, buckets: int = 12,
           budget: int = 65_536) -> DataFrame:
    """Deal documents into length buckets and these into batches.

    The bucket lengths minimize the padding over the histogram of all lengths.
    A batch holds documents of one bucket; its padded size, documents times
    bucket length, stays within ``budget`` tokens.  A document longer than the
    budget is a batch of its own, uncut.  ``length`` gives a document's tokens
    (default: the words of ``text``; null or blank texts have none).

    ``documents`` needs ``doc_id`` and ``text``.  Returns a row per input row:
    ``doc_id``, ``n_tokens``, ``bucket_length``, ``batch`` (from 0 in each
    bucket) and ``place`` (from 0 in each batch).  An empty table gives no rows.
    """
    length = words(F.col("text")) if length is None else length
    sizes = written(documents.select("doc_id", length.alias("n_tokens"))
                    .withColumn("bin", _rounded(F.col("n_tokens"))), "packing")
    histogram = sizes.groupBy("bin").count().orderBy("bin").collect()
    bounds = best_bounds(np.array([r[0] for r in histogram], dtype=np.int64),
                         np.array([r[1] for r in histogram]), buckets) if histogram else []
    bucket = F.least(*(F.when(F.col("bin") <= b, b) for b in [*bounds, 2**62, 2**62])).cast("long")
    rows = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("bucket_length", F.lit(1))))
    return numbered(sizes.withColumn("bucket_length", bucket), "bucket_length", "doc_id", "number") \
        .select("doc_id", "n_tokens", "bucket_length", F.floor(F.col("number") / rows).alias("batch"),
                (F.col("number") % rows).alias("place"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of all documents by their number of words."""
    return packed(read_table(spark, tables_dir, "documents"))
