"""Similarity join of documents on their sets of word n-grams.

The documents and their n-grams form a sparse 0/1 matrix whose product with
its own transpose holds the number of n-grams that two documents share.  The
join finds the entries that can reach the threshold without forming the product:

* A column is common if many documents have its n-gram.  Of each row the product
  runs over the rarest n-grams only: as many as its size allows to be missing from
  a linked row, plus one.  Two rows that link share one of these, while a passage
  that many documents quote brings none of them together.
* For the pairs that meet, the bounds on their sizes and on 512-bit parity sketches
  discard most; the others' whole n-gram sets are intersected.
* Documents with equal sets are one row of the matrix.  Of a large block, the rows
  that meet in one column, each is compared at first with its neighbours and with the
  most typical rows, as edited copies resemble their source more than one another.
  Afterwards members of different components are compared in full, so no link that
  matters to a component is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm.components import components
from quayline.llm.storage import written
from quayline.llm.word_hash import mix, shingles, text_words
from quayline.sources.tables import read_table

# Parity sketches of a set: a brief one that goes with every member of a block and
# a fine one for the candidate pairs, which also tells long texts apart.
SKETCH_LONGS, FINE_LONGS = 8, 64
NEIGHBOURS = 2
# So many of a large block's most typical rows are compared with all others.
TYPICAL = 2
# N-grams are counted by the leading bits of their hash; a row carries this many counts.
SLOTS, SLOTS_OF_ROW, SLOT_SHIFT = 1 << 20, 1 << 9, np.uint64(44)
# Up to this many rows of two numbers are sent to every executor.
BROADCAST_ROWS = 1_000_000


def _grams_of_rows(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray], list[int | None]]]:
    """The first row, n-gram sets and set keys of runs of rows."""
    for row, counts, hashes, _ in text_words(column):
        sets = [shingles(words, size) for words in np.split(hashes, np.cumsum(counts)[:-1])]
        yield row, sets, [int(mix(mix(s ^ np.uint64(77)).sum(keepdims=True)).view(np.int64)[0]) if len(s) else None
                          for s in sets]


def _key_rows(size: int):
    """Rows (doc_id, n_shingles, set_key) of (doc_id, text); equal sets have equal keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets, keys in _grams_of_rows(batch.column(1), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(map(len, sets), pa.int64()),
                     pa.array(keys, pa.int64())], names=["doc_id", "n_shingles", "set_key"])

    return run, "doc_id long, n_shingles long, set_key long"


def _commonness(texts: DataFrame, size: int) -> np.ndarray:
    """How common the n-grams of each of ``SLOTS`` hash ranges are, on a
    logarithmic scale of one byte, counted over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for _, sets, _ in _grams_of_rows(batch.column(0), size):
                np.add.at(counts, (np.concatenate(sets) >> SLOT_SHIFT).astype(np.int64), 1)
        yield from _slot_rows(dict(enumerate(counts.reshape(-1, SLOTS_OF_ROW))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), dtype=np.int64)
        yield from _slot_rows(sums)

    # A fixed number of partitions: few would be enough for the shuffle's compressed
    # size, but each would hold many counts at once.
    rows = texts.select("text").mapInArrow(count, "part int, counts binary").repartition(64, "part") \
        .mapInArrow(add, "part int, counts binary").collect()
    counts = np.concatenate([np.frombuffer(r["counts"], dtype=np.int64) for r in sorted(rows)]) \
        if rows else np.zeros(SLOTS)
    return np.minimum(8 * np.log2(counts + 1), 255).astype(np.uint8)


def _slot_rows(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays(
        [pa.array(counts, pa.int32()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
        names=["part", "counts"])


def _rarest(grams: np.ndarray, common: np.ndarray, threshold: float) -> np.ndarray:
    """The rarest n-grams of a set, as many as must hold one that a linked set has."""
    many = len(grams) - ceil(threshold * len(grams) - 1e-9) + 1
    order = (common[grams >> SLOT_SHIFT].astype(np.uint64) << np.uint64(56)) | (grams >> np.uint64(8))
    return grams[np.argpartition(order, many - 1)[:many]]


def _block_rows(size: int, threshold: float, common: np.ndarray):
    """Rows (block, rarity, set_key) of (text): a block for each of a set's rarest
    n-grams.  ``rarity`` is low for sets of common n-grams, the typical ones of a group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}  # a task gives the blocks of equal sets once
        for batch in batches:
            for _, sets, keys in _grams_of_rows(batch.column(0), size):
                blocks, owners, rarity = ([np.empty(0, dtype=np.int64)] for _ in range(3))
                for grams, key in zip(sets, keys):
                    if key not in seen:
                        seen.add(key)
                        blocks.append(_rarest(grams, common, threshold).view(np.int64))
                        owners.append(np.full(len(blocks[-1]), key))
                        rarity.append(np.full(len(blocks[-1]), -int(1000 * common[grams >> SLOT_SHIFT].mean())))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (blocks, rarity, owners)],
                                                 names=["block", "rarity", "set_key"])

    return run, "block long, rarity long, set_key long"


def _pairs_of_blocks(rows: np.ndarray, first: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Pairs (a, b) of near neighbours in the blocks of sorted rows, pairs of every row
    with the first of its block, and which rows are of blocks that this leaves unfinished.
    ``first`` holds earlier rows of the first block."""
    rows = np.concatenate([first, rows])
    begins = np.flatnonzero(np.concatenate(([True], rows[1:, 0] != rows[:-1, 0]))) if len(rows) else np.empty(0, int)
    lengths = np.diff(np.append(begins, len(rows)))
    large = np.repeat(lengths > NEIGHBOURS + 1, lengths)
    begin = np.repeat(begins, lengths)
    a, b = [], []
    for gap in range(1, NEIGHBOURS + 1):
        same = np.flatnonzero(rows[gap:, 0] == rows[:-gap, 0])
        a.append(rows[same, 1])
        b.append(rows[same + gap, 1])
    for typical in range(TYPICAL):
        far = np.flatnonzero(large & (np.arange(len(rows)) - begin > typical + NEIGHBOURS))
        a.append(rows[begin[far] + typical, 1])
        b.append(rows[far, 1])
    return a, b, large[len(first):]


def _neighbour_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (block, set_key), sorted by block and with equal rows together: pairs to
    compare first (block null) and the members of blocks that this leaves unfinished."""
    held = np.empty((0, 2), dtype=np.int64)
    first = held  # the first rows of a block of which rows were given before its end
    end = object()
    batches = iter(batches)
    while True:
        batch = next(batches, end)
        if batch is not end:
            held = np.concatenate([held, np.column_stack([batch.column(i).to_numpy() for i in (0, 1)])])
        if not len(held):
            if batch is end:
                return
            continue
        keep = np.ones(len(held), dtype=bool)
        keep[1:] = (held[1:] != held[:-1]).any(axis=1)
        held = held[keep]
        # The last block may go on in the next batch.
        cut = len(held) if batch is end else int(np.searchsorted(held[:, 0], held[-1, 0]))
        if batch is not end and len(held) - cut > 100_000:
            # A very large block: most of its rows are given now, and a few stay to
            # meet the next ones.
            cut = len(held) - NEIGHBOURS - 1
        rows, held = held[:cut], held[cut:]
        if not len(rows):
            continue
        if len(first) and first[0, 0] != rows[0, 0]:
            first = first[:0]
        a, b, large = _pairs_of_blocks(rows, first)
        if len(held) and held[0, 0] == rows[-1, 0]:
            if not len(first) or first[0, 0] != held[0, 0]:
                begin = int(np.searchsorted(rows[:, 0], held[0, 0]))
                first = rows[begin:begin + NEIGHBOURS + 1]
        pairs = sum(map(len, a))
        blocks = pa.concat_arrays([pa.nulls(pairs, pa.int64()), pa.array(rows[large, 0], pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [blocks, pa.array(np.concatenate([*a, rows[large, 1]]), pa.int64()),
             pa.concat_arrays([pa.array(np.concatenate(b), pa.int64()), pa.nulls(int(large.sum()), pa.int64())])],
            names=["block", "a", "b"])
        if batch is end:
            return


def _parities(grams: np.ndarray, longs: int) -> np.ndarray:
    """Whether the set has an odd number of n-grams in each of 64 * ``longs`` bins.
    Two sets differ in at least as many n-grams as in bins."""
    bins = np.bincount((grams & np.uint64(64 * longs - 1)).astype(np.int64), minlength=64 * longs)
    return np.packbits((bins & 1).astype(np.uint8)).view(np.int64)


def _set_rows(size: int):
    """Rows (set_key, node, n, sketch, fine, grams) of (set_key, node, text)."""
    lists = pa.list_(pa.int64())
    schema = pa.schema([("set_key", pa.int64()), ("node", pa.int64()), ("n", pa.int64()),
                        ("sketch", lists), ("fine", lists), ("grams", lists)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets, _ in _grams_of_rows(batch.column(2), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), batch.column(1).slice(row, len(sets)),
                     pa.array(map(len, sets), pa.int64()),
                     *(pa.array([_parities(grams, longs) for grams in sets], lists)
                       for longs in (SKETCH_LONGS, FINE_LONGS)),
                     pa.array([grams.view(np.int64) for grams in sets], lists)], schema=schema)

    return run, "set_key long, node long, n long, sketch array<long>, fine array<long>, grams array<long>"


def _may_link(threshold: float) -> Column:
    """Whether the sizes and sketches of sets x and y leave room for a link."""
    apart = reduce(Column.__add__, (F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i]))
                                    for i in range(SKETCH_LONGS)))
    total = F.col("x.n") + F.col("y.n")
    return (F.least("x.n", "y.n") >= F.greatest("x.n", "y.n") * F.lit(threshold) - 1e-9) & \
        (apart <= total * F.lit((1 - threshold) / (1 + threshold)) + 1e-9)


def _few(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` and have it broadcast if it is small; else it is shuffled."""
    df = written(df, job)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs of nodes (a, b) whose accumulated overlap reaches the threshold."""
    def of_both(pairs: DataFrame, column: str) -> DataFrame:
        """Pairs with ``column`` of a as ``p`` and of b as ``q``."""
        sides = [sets.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col(column).alias(name))
                 .join(pairs, end) for end, name in (("a", "p"), ("b", "q"))]
        return sides[0].join(sides[1], ["a", "b"])

    apart = F.aggregate(F.zip_with("p", "q", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    bound = (F.col("n_a") + F.col("n_b")) * F.lit((1 - threshold) / (1 + threshold)) + 1e-9
    near = of_both(_few(pairs, "ngram_pairs"), "fine").where(apart <= bound).select("a", "b")
    shared = F.size(F.array_intersect("p", "q"))
    union = F.size("p") + F.size("q") - shared
    return of_both(_few(near, "ngram_pairs"), "grams") \
        .where(shared.cast("long") * 10_000 >= F.lit(round(threshold * 10_000)) * union).select("a", "b")


def similar_documents(documents: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose sets of word n-grams are alike.

    ``documents`` has columns ``doc_id`` and ``text``; others are ignored.
    Words are runs of anything but ASCII white space, with A-Z as a-z.  Two
    documents link when the Jaccard similarity of their sets of ``size``-word
    n-grams is at least ``threshold`` (four decimals count).  A text with fewer
    words is one n-gram.  Null and blank texts have no n-grams and no links.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id that can be reached over links.  Rows
    that repeat a doc_id count as one document.  An empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = written(texts.mapInArrow(*_key_rows(size)), "ngram_rows")
    # The blocks go straight into the shuffle: hashing the texts again is cheaper
    # than a table of all blocks.  Stating the number of partitions keeps Spark from
    # merging them, so each task sorts few rows at a time.
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = texts.select("text").mapInArrow(*_block_rows(size, threshold, _commonness(texts, size)))
    near = written(blocks.repartition(parts, "block").sortWithinPartitions("block", "rarity", "set_key")
                   .select("block", "set_key").mapInArrow(_neighbour_rows, "block long, a long, b long"), "ngram_blocks")

    keys = rows.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    paired = near.select(F.explode(F.array("a", "b")).alias("set_key")).where("set_key is not null").distinct()
    wanted = _few(keys.join(paired, "set_key"), "ngram_wanted")
    sets = written(texts.join(wanted, F.col("node") == F.col("doc_id"))
                   .select("set_key", "node", "text").mapInArrow(*_set_rows(size)), "ngram_sets")
    brief = sets.select("set_key", "node", "n", "sketch")

    first = near.where("block is null").select("a", "b").distinct() \
        .join(brief.alias("x"), F.col("a") == F.col("x.set_key")) \
        .join(brief.alias("y"), F.col("b") == F.col("y.set_key")) \
        .where(_may_link(threshold)).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    found = components(_links(first, sets, threshold))

    members = written(near.where("block is not null").select("block", F.col("a").alias("set_key"))
                      .join(brief, "set_key").join(found, "node", "left")
                      .withColumn("component", F.coalesce("component", "node")), "ngram_members")
    split = members.groupBy("block", "component").agg(F.count("*").alias("size")).groupBy("block") \
        .agg(F.max_by("component", "size").alias("main"), F.count("*").alias("parts")).where("parts > 1")
    apart = members.join(split, "block").where("component <> main")
    rest = apart.alias("x").join(
        members.alias("y"),
        (F.col("x.block") == F.col("y.block")) & (F.col("x.component") != F.col("y.component")) &
        ((F.col("y.component") == F.col("x.main")) | (F.col("x.node") < F.col("y.node"))) & _may_link(threshold)) \
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    more = written(_links(rest, sets, threshold), "ngram_links")
    if not more.isEmpty():
        found = components(more.union(found.select("node", "component")))

    named = keys.join(found, "node", "left") \
        .select("set_key", F.coalesce("component", "node").alias("component_id"))
    return rows.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def four_word_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word n-grams."""
    return similar_documents(read_table(spark, tables_dir, "documents"), size=4, threshold=0.85)
