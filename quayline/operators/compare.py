"""Keyed comparison of two states of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_states(a: DataFrame, b: DataFrame, key: str, columns: Sequence[str],
                   blank_is_null: bool = True) -> DataFrame:
    """Per key: ``only_a``, ``only_b`` or ``changed`` with the differing columns.

    Both sides must hold one row per key.  They are unioned and compared in one
    aggregation per key (no full outer join); ``''`` counts as NULL when
    ``blank_is_null``, and NULL equals NULL.  Equal keys give no row.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        vals = [F.nullif(F.col(c), F.lit("")) if blank_is_null else F.col(c) for c in columns]
        return df.select(key, F.lit(name).alias("_side"),
                         F.struct(*[v.alias(c) for v, c in zip(vals, columns)]).alias("_v"))

    per_key = side(a, "a").unionByName(side(b, "b")).groupBy(key).agg(
        F.max(F.when(F.col("_side") == "a", F.col("_v"))).alias("a"),
        F.max(F.when(F.col("_side") == "b", F.col("_v"))).alias("b"),
        F.max(F.col("_side") == "a").alias("has_a"),
        F.max(F.col("_side") == "b").alias("has_b"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in columns]))
    status = (F.when(~F.col("has_b"), F.lit("only_a"))
              .when(~F.col("has_a"), F.lit("only_b"))
              .when(F.size(changed) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (per_key.select(key, status.alias("status"),
                           F.when(status == "changed", changed).otherwise(empty)
                           .alias("changed_columns"))
            .where(F.col("status").isNotNull()))
