"""Search for benchmark items that leaked into documents.

A window that resembles an item shares most five-word shingles with it, so it has at
least one of the item's rarest, as many as may be missing plus one.  These bring
documents and items together, while phrases that many items begin with do not.  Of
such a document every window as long as the item is tried that has enough of the
item's shingles.  Windows and items get 64-bit SimHash fingerprints; those within the
search radius are compared by the exact similarity of their weighted shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.llm.storage import written
from quayline.sources.tables import read_table

# At a similarity of 0.8, fingerprints differ in 10 of 64 bits on average, with a
# standard deviation of 3; one pair in about ten thousand differs in more than 20.
RADIUS = 20
# Up to this many benchmark shingles (16 bytes each) are sent to every executor;
# more are joined by shuffling.
BROADCAST_SHINGLES = 1_000_000

FINGERPRINT = """
aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(
    2 * aggregate(grams, 0, (n, g) -> n + cast(shiftright(g, b) & 1 AS int)) > size(grams), shiftleft(1L, b), 0L))
"""

# Shared weight over united weight, where a shingle weighs as often as it occurs.
SIMILARITY = """
aggregate(array_intersect(grams, item), 0, (n, g) -> n + least(
    size(filter(grams, x -> x = g)), size(filter(item, x -> x = g))),
    n -> n / (size(grams) + size(item) - n))
"""

# Starts of the windows that hold at least ``need`` of the places ``hits``: from the
# last start that reaches the last of them to the first of them.
STARTS = """
if(size(hits) < need, array(), array_distinct(flatten(transform(
    filter(sequence(0, size(hits) - need), i -> get(hits, i + need - 1) - get(hits, i) < size(item)),
    i -> sequence(greatest(0, get(hits, i + need - 1) - size(item) + 1),
                  least(get(hits, i), greatest(0, size(grams) - size(item))))))))
"""


def _shingled(texts: DataFrame, *keep: str) -> DataFrame:
    """Hashes of every run of five words, in text order, as ``grams``; texts with
    fewer words drop out."""
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[\x20\x09-\x0D]+", " ")), " ")
    return texts.select(*keep, words.alias("words")).where(F.size("words") >= 5).select(*keep, F.expr(
        "transform(sequence(0, size(words) - 5), "
        "i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2), get(words, i + 3), get(words, i + 4)))")
        .alias("grams"))


def _rarest(items: DataFrame, threshold: float) -> DataFrame:
    """(item_id, gram) of each item's shingles that the fewest items have, one more
    than a window of ``threshold`` may lack."""
    grams = items.select("item_id", F.size("item").alias("length"), F.explode("item").alias("gram"))
    order = Window.partitionBy("item_id").orderBy("n", "gram")
    return grams.join(grams.groupBy("gram").agg(F.count("*").alias("n")), "gram") \
        .withColumn("place", F.row_number().over(order)) \
        .where(F.col("place") <= F.col("length") - F.ceil(F.col("length") * threshold - 1e-9) + 1) \
        .select("item_id", "gram").distinct()


def leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find the documents that contain a benchmark item or a near copy of one.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored.  Case and the kind of white space do
    not matter.  Texts and items that are null or have fewer than five words
    match nothing.  Rows that repeat an id count as one document or item, which has
    what any of them has.

    Returns a row per document and item with a similarity of ``threshold`` or
    more: ``doc_id``, ``item_id``, ``first_word`` (from 0) of the best window and
    its ``similarity``.  Empty tables give no rows.
    """
    documents = documents.select("doc_id", "text")
    items = written(_shingled(benchmark, "item_id").withColumn("fingerprint", F.expr(FINGERPRINT))
                    .withColumnsRenamed({"grams": "item", "fingerprint": "item_fingerprint"}), "benchmark_items")
    rarest = written(_rarest(items, threshold), "benchmark_shingles")
    if rarest.count() <= BROADCAST_SHINGLES:
        rarest = F.broadcast(rarest)
    # The outer form keeps Spark from hashing every text twice, once to test for rows.
    pairs = written(_shingled(documents, "doc_id").select("doc_id", F.explode_outer("grams").alias("gram"))
                    .join(rarest, "gram").select("doc_id", "item_id").distinct(), "benchmark_pairs")

    need = F.ceil((F.size("item") + F.least(F.size("item"), F.size("grams"))) * (threshold / (1 + threshold)) - 1e-9)
    near = _shingled(documents.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id") \
        .join(pairs, "doc_id").join(items, "item_id").withColumn("need", need.cast("int")) \
        .withColumn("hits", F.expr("filter(sequence(0, size(grams) - 1), p -> array_contains(item, get(grams, p)))"))
    windows = near.withColumn("first_word", F.explode(F.expr(STARTS))) \
        .withColumn("grams", F.slice("grams", F.col("first_word") + 1, F.size("item"))) \
        .where(F.bit_count(F.expr(FINGERPRINT).bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
    return windows.select("doc_id", "item_id", "first_word", F.expr(SIMILARITY).alias("similarity")) \
        .where(F.col("similarity") >= threshold).groupBy("doc_id", "item_id") \
        .agg(F.max(F.struct("similarity", -F.col("first_word"))).alias("best")) \
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.similarity")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in any of the documents."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
