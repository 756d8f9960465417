"""Latest-version selection and key-based upserts.

Both avoid windows partitioned by the entity key: a key holding a large
share of rows would be sorted in one task.  Instead the winning version per
key is found with a partially aggregated ``max`` (one small row per key per
partition), and rows are matched back with a join that AQE can split when a
key is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the greatest ``order_cols`` (compared left to right).

    ``max_by`` over a struct of the ordering columns picks the whole winning
    row in a single partial aggregation.  Among rows tied in every ordering
    column one is kept.
    """
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_cols])
    row = F.struct(*[F.col(c) for c in others])
    return (df.groupBy(*keys).agg(F.max_by(row, order).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
            .select(*df.columns))


def rows_of_latest_load(df: DataFrame, key: str, load_col: str = "load_id") -> DataFrame:
    """Every row of the latest load containing each key (repeats kept).

    Equals applying loads in order where each load deletes the keys it holds
    and inserts all its rows.  Rows without a key replace nothing and all stay.
    """
    latest = df.groupBy(key).agg(F.max(load_col).alias(load_col))
    return df.join(latest, [key, load_col], "left_semi").unionByName(df.where(F.col(key).isNull()))


def upsert_latest(target: DataFrame, staged: DataFrame, key: str,
                  load_col: str = "load_id") -> DataFrame:
    """Replace each staged key's target rows with the staged rows of its latest load.

    A staged key replaces the target only when its load is not older than
    the target's, so re-applying any load changes nothing.  Rows without a key
    match no others; a staged load replaces those it brought before.
    """
    t = target.withColumn("_src", F.lit(0))
    s = staged.withColumn("_src", F.lit(1))
    both = t.unionByName(s)
    keyed = both.where(F.col(key).isNotNull())
    win = (keyed.groupBy(key)
           .agg(F.max(F.struct(F.col(load_col), F.col("_src"))).alias("_w"))
           .select(key, F.col(f"_w.{load_col}").alias(load_col), F.col("_w._src").alias("_src")))
    kept = keyed.join(win, [key, load_col, "_src"], "left_semi")
    loads = staged.where(F.col(key).isNull()).select(F.col(load_col).alias("_load")).distinct()
    keyless = t.where(F.col(key).isNull()).join(loads, F.col(load_col).eqNullSafe(F.col("_load")), "left_anti") \
        .unionByName(s.where(F.col(key).isNull()))
    return kept.unionByName(keyless).drop("_src")


def key_anti_join(target: DataFrame, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not staged (``DELETE ... WHERE id IN (...)``)."""
    return target.join(staged.select(*keys), list(keys), "left_anti")


def upsert(target: DataFrame, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete staged keys from the target, then insert every staged row."""
    return key_anti_join(target, staged, keys).unionByName(staged)
