"""Shards of near-equal bytes by a k-d tree over document metadata.

A tree node holds a range of shards and the documents that go there.  It is
cut along its widest metadata dimension at the point that gives each side the
bytes of its shards, until every node is one shard.  Cuts are found from
histograms that Spark sums over all documents, never by sorting a node.
"""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm.numbering import numbered
from quayline.llm.storage import written
from quayline.sources.tables import read_table

# A point's place along a dimension: 16 bits of the value, then 46 bits of its
# hash, which part points of equal value.
VALUE_BITS, HASH_BITS = 16, 46
# Groups above this share of a shard are dealt out one by one.
HEAVY = 1 / 64


def _places(df: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """Add ``at``, the place along each dimension; numbers are scaled to their
    range, texts take the place of their hash, nulls come first."""
    named = df.select("*", *(c.alias(f"_d{i}") for i, c in enumerate(dimensions.values())))
    numeric = [i for i in range(len(dimensions)) if dict(named.dtypes)[f"_d{i}"] != "string"]
    ends = named.agg(F.lit(0), *(f(f"_d{i}").cast("double") for i in numeric for f in (F.min, F.max))).first()
    low = {i: ends[1 + 2 * k] or 0.0 for k, i in enumerate(numeric)}
    high = {i: ends[2 + 2 * k] or 0.0 for k, i in enumerate(numeric)}
    top = (1 << VALUE_BITS) - 1
    at = []
    for i in range(len(dimensions)):
        value = F.pmod(F.xxhash64(f"_d{i}"), F.lit(top + 1)) if i not in low else \
            F.round((F.col(f"_d{i}") - low[i]) / max(high[i] - low[i], 1e-9) * top).cast("long")
        at.append(F.shiftleft(F.coalesce(value, F.lit(0)).cast("long"), HASH_BITS) +
                  F.shiftrightunsigned(F.xxhash64("key"), 64 - HASH_BITS))
    return named.withColumn("at", F.array(*at)).drop(*(f"_d{i}" for i in range(len(dimensions))))


def _cut(points: DataFrame, nodes: dict[int, dict], spark: SparkSession) -> None:
    """Set ``cut`` of each node so that about ``left`` of its bytes lie below."""
    digits = max(4, 16 - len(nodes).bit_length())
    shift = VALUE_BITS + HASH_BITS
    for node in nodes.values():
        node |= {"prefix": 0, "below": 0}
    while shift > VALUE_BITS:
        step = min(digits, shift)
        table = spark.createDataFrame([(k, n["dim"], n["prefix"]) for k, n in nodes.items()],
                                      "node long, dim int, prefix long")
        place = F.element_at("at", F.col("dim") + 1)
        sums = points.join(F.broadcast(table), "node") \
            .where(F.shiftright(place, shift) == F.col("prefix")) \
            .groupBy("node", F.shiftright(place, shift - step).alias("bin")).agg(F.sum("bytes").alias("bytes")) \
            .collect()
        shift -= step
        for k, node in nodes.items():
            bins = sorted((r["bin"], r["bytes"]) for r in sums if r["node"] == k)
            total = np.cumsum([node["below"], *(b for _, b in bins)])
            i = min(int(np.searchsorted(total, node["left"], "right")) - 1, len(bins) - 1)
            node["prefix"], node["below"] = bins[i][0], int(total[i])
            over = total[i + 1] - node["left"] < node["left"] - total[i]
            node["cut"] = (bins[i][0] + int(over)) << shift


def kd_leaves(points: DataFrame, quotas: list[float]) -> DataFrame:
    """Deal ``points`` (``at``, ``bytes``) to leaves whose bytes are in
    proportion to ``quotas``; adds ``leaf``.  One row per tree node reaches the
    driver with its histogram of at most 65,536 bins a level."""
    spark = points.sparkSession
    points = points.withColumn("node", F.lit(0).cast("long"))
    spans = {0: (0, len(quotas))}
    dims = len(points.select("at").first()[0]) if not points.isEmpty() else 0
    while dims and any(hi - lo > 1 for lo, hi in spans.values()):
        spread = [F.max(F.shiftright(F.col("at")[d], HASH_BITS)) - F.min(F.shiftright(F.col("at")[d], HASH_BITS))
                  for d in range(dims)]
        nodes = {}
        for node, total, *widths in points.groupBy("node").agg(F.sum("bytes"), *spread).collect():
            lo, hi = spans[node]
            if hi - lo > 1:
                mid = (lo + hi) // 2
                share = sum(quotas[lo:mid]) / max(sum(quotas[lo:hi]), 1e-9)
                nodes[node] = {"dim": int(np.argmax(widths)), "left": total * share}
        if not nodes:
            break
        _cut(points, nodes, spark)
        for node in nodes:
            lo, hi = spans.pop(node)
            spans |= {2 * node + 1: (lo, (lo + hi) // 2), 2 * node + 2: ((lo + hi) // 2, hi)}
        table = spark.createDataFrame([(k, n["dim"], n["cut"]) for k, n in nodes.items()],
                                      "node long, dim int, cut long")
        right = (F.element_at("at", F.col("dim") + 1) >= F.col("cut")).cast("int")
        points = points.join(F.broadcast(table), "node", "left") \
            .withColumn("node", F.when(F.col("dim").isNull(), F.col("node")).otherwise(2 * F.col("node") + 1 + right)) \
            .drop("dim", "cut")
    leaves = spark.createDataFrame([(k, lo) for k, (lo, _) in spans.items()], "node long, leaf int")
    return points.join(F.broadcast(leaves), "node").drop("node")


def sharded(documents: DataFrame, target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Deal documents into shards of near-equal bytes, equal texts together.

    Give the number of ``shards`` or the ``target_bytes`` of one.  A document
    counts its text's UTF-8 bytes plus 1 (null: 1).  The dimensions are the
    text's size, its source and its language; the rows of one text count as one
    point.  Texts whose copies fill a large part of a shard are first given to
    the emptiest shards, and the tree divides the rest so that all come out
    alike; a text with more bytes than a shard makes that shard larger.

    ``documents`` needs ``doc_id``, ``text``, ``source`` and ``lang``.  Returns
    a row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot`` (from 0 in each shard, without gaps).  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("key"), "source", "lang"), "sharding_rows")
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"), F.min("size").alias("size"),
                                     F.min("source").alias("source"), F.min("lang").alias("lang"))
    points = written(_places(groups, {"size": F.log2("size"), "source": F.col("source").cast("string"),
                                      "lang": F.col("lang").cast("string")})
                     .select("key", "bytes", "at"), "sharding_points")
    total = points.agg(F.sum("bytes")).first()[0] or 0
    shards = shards or max(1, ceil(total / target_bytes))
    heavy = points.where(F.col("bytes") > total / shards * HEAVY)
    filled = [0] * shards
    dealt = []
    for key, size in heavy.orderBy(F.desc("bytes"), "key").select("key", "bytes").collect():  # at most 64 a shard
        leaf = int(np.argmin(filled))
        filled[leaf] += size
        dealt.append((bytes(key), leaf))
    light = points.where(F.col("bytes") <= total / shards * HEAVY)
    level = max([total / shards, *filled])
    leaves = kd_leaves(light, [max(level - f, 0) for f in filled]).select("key", F.col("leaf").alias("shard")) \
        .union(points.sparkSession.createDataFrame(dealt, "key binary, shard int"))
    placed = written(rows.select("doc_id", "size", "text_crc32", "key").join(leaves, "key").drop("key"), "sharding")
    return numbered(placed, "shard", "doc_id", "slot")


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return sharded(read_table(spark, tables_dir, "documents"), shards=8) \
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"))
