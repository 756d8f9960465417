"""Named quality rules, quarantine split and per-load rule counts.

A rule is a name and a boolean Column that is true for a passing row; a NULL
result fails.  Rules are evaluated once into an array of failed rule names,
so the valid and quarantined sets partition the input exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.text import DATETIME_SHAPE, parse_datetime


@dataclass(frozen=True)
class Rule:
    name: str
    passes: Column


def not_null(name: str, column: str) -> Rule:
    return Rule(name, F.col(column).isNotNull())


def matches(name: str, column: str, pattern: str) -> Rule:
    return Rule(name, F.col(column).rlike(pattern))


def datetime_text(name: str, column: str) -> Rule:
    """Text of shape ``yyyy-MM-dd HH:mm:ss`` that is a real calendar time."""
    return Rule(name, F.col(column).rlike(DATETIME_SHAPE) & parse_datetime(column).isNotNull())


def in_set(name: str, column: str, values: Sequence[str], trim: bool = True) -> Rule:
    c = F.trim(F.col(column)) if trim else F.col(column)
    return Rule(name, c.isin(list(values)))


def max_length(name: str, column: str, n: int) -> Rule:
    return Rule(name, F.length(F.col(column)) <= n)


def sql_rule(name: str, expression: str) -> Rule:
    return Rule(name, F.expr(expression))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    flags = [F.when(F.coalesce(r.passes, F.lit(False)), F.lit(None).cast("string"))
             .otherwise(F.lit(r.name)) for r in rules]
    return F.array_compact(F.array(*flags))


def with_failures(df: DataFrame, rules: Sequence[Rule], col: str = "failed_rules") -> DataFrame:
    return df.withColumn(col, failed_rules(rules))


def split(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``failed_rules``); no rules fail no row."""
    if not rules:
        return df, df.limit(0).withColumn("failed_rules", F.array().cast("array<string>"))
    checked = with_failures(df, rules)
    valid = checked.where(F.size("failed_rules") == 0).drop("failed_rules")
    bad = checked.where(F.size("failed_rules") > 0)
    return valid, bad


def rule_counts(df: DataFrame, rules: Sequence[Rule], quarantine_rules: Sequence[str],
                group: str = "load_id") -> DataFrame:
    """Per group and rule: the group's rows, rows failing the rule, quarantined rows.

    One aggregation computes every rule's count (partial aggregation on the
    map side); ``stack`` then unpivots the few per-group rows, so each rule is
    reported even when its count is zero.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, r in enumerate(rules):
        aggs.append(F.count(F.when(~F.coalesce(r.passes, F.lit(False)), 1)).alias(f"f{i}"))
    q = [r for r in rules if r.name in set(quarantine_rules)]
    any_q = F.lit(False)
    for r in q:
        any_q = any_q | ~F.coalesce(r.passes, F.lit(False))
    aggs.append(F.count(F.when(any_q, 1)).alias("quarantined"))
    per_group = df.groupBy(group).agg(*aggs)
    pairs = ", ".join(f"'{r.name}', f{i}" for i, r in enumerate(rules))
    return per_group.select(
        group, F.expr(f"stack({len(rules)}, {pairs}) AS (rule, failed)"),
        "row_count", "quarantined").select(group, "rule", "row_count",
                                           F.col("failed").cast("bigint").alias("failed"),
                                           "quarantined")
