"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.storage import written

# A task joins up this many of its edges at a time, which bounds its memory.
FOLD_EDGES = 1_000_000


def _fold(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """The same components as the edges (a, b), each node tied to its smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    low = np.arange(len(nodes))
    x, y = ends[:len(a)], ends[len(a):]
    while True:
        p, q = low[x], low[y]
        if (p == q).all():
            break
        np.minimum.at(low, np.maximum(p, q), np.minimum(p, q))
        while (low != low[low]).any():
            low = low[low]
    tied = low != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[low[tied]])], names=["a", "b"])


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append([batch.column(i).to_numpy() for i in (0, 1)])
        size += len(batch)
        if size >= FOLD_EDGES:
            yield _fold(*map(np.concatenate, zip(*held)))
            held, size = [], 0
    if size:
        yield _fold(*map(np.concatenate, zip(*held)))


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star step followed by one small-star step."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    large = both.join(least, "a").where(F.col("b") > F.col("a")) \
        .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("low"))
    return large.join(least, "a").where(F.col("b") > F.col("low")) \
        .select(F.col("b").alias("a"), F.col("low").alias("b")) \
        .union(least.select("a", F.col("low").alias("b"))).distinct()


def _finished(edges: DataFrame) -> bool:
    """Whether every node is tied to one smaller node, which is tied to none."""
    ties = edges.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("to")) \
        .groupBy("node").agg(F.min("to").alias("low"), F.max("to").alias("high"))
    return ties.where("low <> high").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has an edge.

    ``edges`` has two integer columns ``a`` and ``b``; ``component`` is the
    smallest node that can be reached.  In every step each task first joins up
    the edges that it reads, then nodes move towards the smallest of their
    neighbours.  The number of steps grows with the logarithm of the longest
    path; only the answer whether a step was the last reaches the driver.
    """
    edges = written(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b"), "components")
    while True:
        edges = written(edges.mapInArrow(_folded, "a long, b long"), "components")
        if _finished(edges):
            break
        edges = written(_stars(edges), "components")
    return edges.distinct().select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())
