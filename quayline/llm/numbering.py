"""Consecutive numbers for the rows of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096


def numbered(df: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as column ``name``.

    A group is dealt by the hash of ``order`` into slices, so that no task has
    to sort a whole group; a slice's numbers follow those of the slices before
    it.  Only the slices' row counts are gathered per group.  ``df`` is read
    twice and should be cheap to read.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(order), F.lit(SLICES)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    first = sliced.groupBy(group, "_slice").agg(F.count("*").alias("_rows")) \
        .select(F.col(group).alias("_group"), F.col("_slice").alias("_of"),
                F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(order)) - 1
    return sliced.withColumn("_within", within) \
        .join(first, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_of"))) \
        .withColumn(name, F.col("_first") + F.col("_within")) \
        .drop("_slice", "_within", "_group", "_of", "_first")
