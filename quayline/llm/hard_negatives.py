"""Hard negatives for contrastive training, found with an R-tree over vectors.

The vectors are packed by Sort-Tile-Recursive: cut into slabs of equal size along
one coordinate, each slab along the next, and so on, which leaves near vectors in
the same tile.  Runs of rows in that order are the leaves of the tree.  A leaf's
bounding box gives an interval for the inner product with any query, the sum of the
intervals of the coordinates.  Every query visits the leaves from the highest upper
end on; it skips boxes outside its window of scores and those below the last of its
best scores so far.

The tree is searched where it lies: each task streams its part of the vectors past
a block of queries of bounded size, and only the best rows of each query leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.llm.storage import written
from quayline.session import work_dir
from quayline.sources.tables import read_table

TILE_ROWS, LEAF_ROWS, LEVELS = 4096, 256, 3
# Queries that are searched for at a time; larger sets take several passes.
BLOCK = 2048
FOUND = "query long, vec_id long, score long"
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, "
          "positive_score long, negative_score long")


def packed_tree(vectors: DataFrame) -> DataFrame:
    """Write (vec_id, label, vector) in Sort-Tile-Recursive order.

    The cuts are approximate quantiles within each slab, one short row per slab.
    A hash of vec_id parts equal coordinates, so copies of one vector don't make a
    slab larger.
    """
    rows = written(vectors.withColumn("tile", F.lit(0).cast("long")), "vectors")
    cuts = ceil(max(1, rows.count() / TILE_ROWS) ** (1 / LEVELS))

    def place(level: int) -> Column:
        part = F.shiftrightunsigned(F.xxhash64("vec_id", F.lit(level)), 34) / float(1 << 30)
        return F.coalesce(F.get("vector", F.lit(level)), F.lit(0)) + part

    for level in range(LEVELS if cuts > 1 else 0):
        bounds = rows.groupBy("tile").agg(
            F.percentile_approx(place(level), [i / cuts for i in range(1, cuts)]).alias("bounds"))
        slab = F.size(F.filter("bounds", lambda bound: bound < F.col("place")))
        rows = rows.withColumn("place", place(level)).join(bounds, "tile") \
            .withColumn("tile", F.col("tile") * cuts + slab).drop("bounds", "place")
    parts = 4 * vectors.sparkSession.sparkContext.defaultParallelism
    rows = rows.withColumn("place", place(LEVELS))
    return written(rows.repartitionByRange(parts, "tile", "place").sortWithinPartitions("tile", "place")
                   .select("vec_id", "label", "vector"), "vector_tree")


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers, cut or filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[row[column < width], column[column < width]] = vectors.flatten().to_numpy()[column < width]
    return out


class Queries:
    """A block of queries and their best rows so far.

    A query is an anchor, its window of scores, and whether it looks for rows of
    the anchor's label or of others.  Rows with the anchor's vec_id don't count.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, anchor: np.ndarray,
                 low: np.ndarray, high: np.ndarray, same: bool, best: int):
        self.ids, self.labels, self.vectors, self.anchor = ids, labels, vectors, anchor
        self.low, self.high, self.same, self.best = low, high, same, best
        self.found = np.empty((3, 0), dtype=np.int64)  # query, -score, vec_id
        self.least = low.astype(np.float64)  # a row must reach this score

    def _keep_best(self, new: list[np.ndarray]) -> None:
        found = np.concatenate([self.found, *new], axis=1)
        found = found[:, np.lexsort(found[::-1])]
        begins = np.searchsorted(found[0], np.arange(len(self.anchor)))
        rank = np.arange(found.shape[1]) - begins[found[0]]
        self.found = found[:, rank < self.best]
        last = found[:, rank == self.best - 1]
        self.least[last[0]] = np.maximum(self.least[last[0]], -last[1])

    def _search_leaf(self, which: np.ndarray, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows of a leaf that may be among the best of the queries ``which``."""
        anchor = self.anchor[which]
        anchors, where = np.unique(anchor, return_inverse=True)
        scores = (self.vectors[anchors] @ rows.T)[where]
        fits = (self.labels[anchor][:, None] == labels) == self.same
        fits &= (self.ids[anchor][:, None] != ids) & (scores >= self.least[which][:, None])
        fits &= scores <= self.high[which][:, None]
        many = np.flatnonzero(fits.sum(axis=1) > 4 * self.best)
        if len(many):  # only the best of these can matter
            kept = np.where(fits[many], scores[many].astype(np.float64), -np.inf)
            fits[many] &= kept >= np.partition(kept, -self.best, axis=1)[:, [-self.best]]
        query, row = np.nonzero(fits)
        return np.stack([which[query], -scores[query, row].astype(np.int64), ids[row]])

    def search(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        """Search consecutive rows of the tree, best boxes first."""
        # Whole numbers below 2**53 are exact as floats, which multiply faster.
        largest = float(max(np.abs(rows).max(initial=0), np.abs(self.vectors).max(initial=0)))
        kind = np.float64 if largest ** 2 * rows.shape[1] < 1 << 53 else np.int64
        self.vectors, rows = self.vectors.astype(kind), rows.astype(kind)
        begins = np.arange(0, len(rows), LEAF_ROWS)
        floor, ceiling = (f.reduceat(rows, begins).astype(np.float64) for f in (np.minimum, np.maximum))
        up, down = np.maximum(self.vectors, 0).astype(np.float64), np.minimum(self.vectors, 0).astype(np.float64)
        slack = 1e-9 * largest ** 2 * rows.shape[1] if kind is np.int64 else 0
        upper = (up @ ceiling.T + down @ floor.T + slack)[self.anchor]
        lower = (up @ floor.T + down @ ceiling.T - slack)[self.anchor]
        order = np.argsort(-upper, axis=1, kind="stable")
        upper[lower > self.high[:, None]] = -np.inf
        done = 0
        while done < len(begins):  # 1, 1, 2, 4, ... boxes of each query at a time
            boxes = order[:, done:max(1, 2 * done)]
            done += boxes.shape[1]
            query, at = np.nonzero(np.take_along_axis(upper, boxes, 1) >= self.least[:, None])
            if not len(query):
                continue
            leaf = boxes[query, at]
            by_leaf = np.argsort(leaf, kind="stable")
            ends = np.flatnonzero(np.diff(leaf[by_leaf])) + 1
            new = []
            for which in np.split(by_leaf, ends):
                span = slice(begins[leaf[which[0]]], begins[leaf[which[0]]] + LEAF_ROWS)
                new.append(self._search_leaf(query[which], ids[span], labels[span], rows[span]))
            self._keep_best(new)


def _best(tree: DataFrame, queries: Queries) -> DataFrame:
    """The best rows (query, vec_id, score, rank) of each query over the whole tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                queries.search(batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                               _matrix(batch.column(2), queries.vectors.shape[1]))
        query, score, vec_id = queries.found
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(vec_id), pa.array(-score)],
                                         names=["query", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return tree.mapInArrow(run, FOUND).withColumn("rank", rank).where(F.col("rank") <= queries.best)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other
    labels whose scores lie in a window below the positive's.

    ``vectors`` has ``vec_id``, an integer ``label`` and ``vector``, an array of
    whole numbers; other columns are ignored.  Rows with a null take no part.  Of
    rows that repeat a vec_id the least one counts.  A row's score is its inner
    product with the anchor, which must fit 64 bits; a shorter vector counts as
    ending in zeros.  Higher scores come first, ties by smaller vec_id.

    An anchor's positives are the first ``positives`` other rows of its label.  A
    negative scores from ``window[0]`` to ``window[1]`` percent of the positive.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a pair without negatives has no row.
    An empty table gives no rows.
    """
    spark = vectors.sparkSession
    row = F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))
    tree = packed_tree(vectors.select("vec_id", "label", "vector").dropna()
                       .where(~F.exists("vector", lambda x: x.isNull()))
                       .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row"))
                       .select("vec_id", "row.label", "row.vector"))
    anchors = written(tree.where(is_anchor), "anchors")
    blocks = ceil(anchors.count() / BLOCK)
    result = work_dir(spark, "hard_negatives")
    spark.createDataFrame([], RESULT).write.parquet(result)
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if not len(block):
            continue
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        vectors = pa.concat_arrays(block["vector"].chunks)
        matrix = _matrix(vectors, max(vectors.value_lengths().to_pylist()))
        every = np.arange(len(ids))
        most = np.full(len(ids), np.inf)
        pairs = _best(tree, Queries(ids, labels, matrix, every, -most, most, True, positives)).toArrow()
        anchor, score = pairs["query"].to_numpy(), pairs["score"].to_numpy()
        low, high = -(-score * window[0] // 100), score * window[1] // 100
        found = _best(tree, Queries(ids, labels, matrix, anchor, low, high, False, negatives))
        about = spark.createDataFrame(pa.table({
            "query": np.arange(len(anchor)), "anchor_id": ids[anchor],
            "positive_id": pairs["vec_id"].to_numpy(), "positive_score": score}))
        found.join(F.broadcast(about), "query").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(result)
    return spark.read.schema(RESULT).parquet(result)


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Components are rounded down to 256ths.  Every seventh label is moved on by one,
    so that some positives are noisy.  Rows with a component that is null or not
    finite are left out.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.where(finite).select(
        "vec_id", label.alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")),
        F.col("vec_id") % 100 == 0)
