"""Mixing of document sources to target shares of a word budget.

Every source gets a target number of words from its weight.  It gives all of its
documents as often as the target holds its whole size, and fills the rest with a
weighted sample drawn by the method of Efraimidis and Spirakis: each document gets
an exponential random key divided by its quality weight, and those with the
smallest keys are taken until the words are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.llm.packing import words
from quayline.llm.storage import written
from quayline.sources.tables import read_table

# A source's keys are cut into this many ranges of about equal probability, so
# that only the range in which the words run out has to be sorted.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target``, each source's words in the mix, to (source, source_size).

    The sources, in code point order with null last, take the ``weights`` in turn
    and divide ``share`` of all words by them.  No target is above ``most`` times
    its source's size; what this leaves over goes to the others by weight, until
    no target is above.  This is like pouring the words into vessels as wide as the
    weights: with the sources ordered by the level at which they are full, running
    sums give the level of the others once these are full, and the highest of them
    is the final one.  All sources, one row each, are handled in one task.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(rest)
    return sizes.select("source", "source_size", weight.alias("weight"), limit.alias("limit")) \
        .withColumn("full_at", F.col("limit") / F.col("weight")) \
        .withColumn("level", level) \
        .select("source", "source_size",
                F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target"))


def _exponential_key(weight: Column, seed: int) -> Column:
    """A random key of each doc_id: exponential, with the weight as its rate."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.when(weight > 0, -F.log(uniform) / weight).otherwise(F.lit(float("inf")))


def mixed(documents: DataFrame, qualities: DataFrame | None = None, weights: Sequence[float] = (5, 2, 1),
          share: float = 1.0, most: float = 3.0, seed: int = 7) -> DataFrame:
    """Decide how many words of each document a mix of all sources takes.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  A document's size is its number of words (null or blank: 0).
    ``qualities`` (``doc_id``, ``weight``) makes documents likelier in a source's
    incomplete pass; those without a weight count 1, those of weight 0 come last.
    Weights that average about 1 spread the work best.  :func:`source_targets`
    describes ``weights``, ``share`` and ``most``.

    Documents are taken whole.  The last one of a source is taken if that brings
    the source nearer to its target, so a source misses it by at most half a
    document.  The same rows and ``seed`` give the same mix.

    Returns a row per input row: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` (the source's words) and ``taken`` (the document's words, repeats
    counted).  Rows that repeat a doc_id are documents of their own with the same
    key.  An empty table gives no rows.
    """
    sizes = documents.select("doc_id", F.col("source").cast("string").alias("source"),
                             words(F.col("text")).alias("size"))
    weight = F.lit(1.0)
    if qualities is not None:
        known = qualities.groupBy("doc_id").agg(F.avg("weight").alias("quality"))
        sizes = sizes.join(known, "doc_id", "left")
        weight = F.coalesce(F.nanvl("quality", F.lit(1.0)), F.lit(1.0))
    rows = written(sizes.select("doc_id", "source", "size", _exponential_key(weight, seed).alias("key"))
                   .withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES)), "mixing")

    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = slices.withColumn("begin", F.coalesce(F.sum("slice_size").over(before), F.lit(0))) \
        .join(targets.select(F.col("source").alias("of"), "source_size", "target", passes.alias("passes")),
              F.col("source").eqNullSafe(F.col("of"))) \
        .select("of", F.col("slice").alias("part"), "source_size", "target", "passes", "begin", "slice_size",
                (F.col("target") - F.col("passes") * F.col("source_size")).alias("left"))
    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))

    # A document is in the incomplete pass if its middle word is.
    cut = (F.col("begin") < F.col("left")) & (F.col("begin") + F.col("slice_size") > F.col("left"))
    upto = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("begin") + upto - F.col("size") / 2
    whole = placed.where(~cut).withColumn("extra", F.col("begin") + F.col("slice_size") <= F.col("left"))
    parted = placed.where(cut).withColumn("extra", middle <= F.col("left"))
    return whole.unionByName(parted).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("size") * (F.col("passes") + F.col("extra").cast("int"))).cast("long").alias("taken"))


def quality_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of all documents with good ones preferred: a document labelled good
    is four times as likely to come early as one labelled bad."""
    weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)
    qualities = read_table(spark, tables_dir, "labels").select("doc_id", weight.alias("weight"))
    return mixed(read_table(spark, tables_dir, "documents"), qualities) \
        .select("doc_id", "size", "source_size", "target", "taken")
