"""Casting text layers into typed model tables.

Three ways to describe a target: a typed load spec (column, type, source),
a column-mapping table, or a width profile measured from the data.  Each
compiles to a single ``select`` so Catalyst sees one projection.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.text import nullify_tokens, parse_datetime, parse_truncated

_TEXT_TYPE = re.compile(r"^\s*(n?varchar|character varying|char|text|string)\b", re.I)
_INT_TYPES = {"int": "int", "integer": "int", "smallint": "int", "bigint": "bigint"}
_TS_TYPES = {"timestamp", "datetime", "timestamp without time zone", "timestamp_ntz"}


def warehouse_type_to_spark(type_name: str) -> str:
    """Spark type for a warehouse column type name (widths become text)."""
    t = type_name.strip().lower()
    if _TEXT_TYPE.match(t):
        return "string"
    if t in _INT_TYPES:
        return _INT_TYPES[t]
    if t in _TS_TYPES:
        return "timestamp_ntz"
    if t == "boolean" or t == "bool":
        return "boolean"
    return t


def cast_text(c: Column, type_name: str) -> Column:
    """Convert text to ``type_name`` the way the model loads do.

    Integers accept digits with an optional fraction and truncate; timestamps
    need ``yyyy-MM-dd HH:mm:ss``; booleans are true only for the text
    ``true``; anything unparsable is NULL.
    """
    st = warehouse_type_to_spark(type_name)
    if st == "string":
        return c.cast("string")
    if st in ("int", "bigint"):
        return parse_truncated(c, st)
    if st == "timestamp_ntz":
        return parse_datetime(c)
    if st == "boolean":
        return F.coalesce(c == F.lit("true"), F.lit(False))
    return c.try_cast(st)


@dataclass(frozen=True)
class TypedColumn:
    name: str
    type_name: str
    from_column: str | None = None


def typed_projection(df: DataFrame, spec: Sequence[TypedColumn],
                     null_tokens: Sequence[str] | None = None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Select each spec column cast from its source; optional null tokens first.

    Columns named in ``keep`` are carried through unchanged after the spec.
    """
    cols = []
    for c in spec:
        src = F.col(c.from_column or c.name)
        if null_tokens is not None:
            src = nullify_tokens(src, null_tokens)
        cols.append(cast_text(src, c.type_name).alias(c.name))
    return df.select(*cols, *[F.col(k) for k in keep])


def compile_mapping(mapping_rows: Sequence[dict]) -> list[tuple[str, Column]]:
    """Columns of a model load from active column-mapping rows.

    Rows are taken in ``column_sequence`` order; a source name containing
    ``derive`` is computed from ``derive_desc`` as a SQL expression (NULL when
    the mapping gives no expression).  Mapped columns come first, then derived
    ones.  The mapping is a small
    configuration table collected on the driver, never the data.
    """
    rows = sorted(mapping_rows, key=lambda r: r["column_sequence"])
    mapped, derived = [], []
    for r in rows:
        target = r["target_column_name"]
        st = warehouse_type_to_spark(r["target_data_type"])
        if "derive" in r["source_column_name"]:
            desc = r.get("derive_desc")
            if desc is None or not str(desc).strip():
                derived.append((target, F.lit(None).cast(st)))
                continue
            expr = F.expr(desc)
            derived.append((target, expr if st == "string" else expr.try_cast(st)))
        else:
            mapped.append((target, cast_text(F.col(f"`{r['source_column_name']}`"),
                                             r["target_data_type"])))
    return mapped + derived


def mapping_projection(df: DataFrame, mapping_rows: Sequence[dict]) -> DataFrame:
    return df.select(*[c.alias(n) for n, c in compile_mapping(mapping_rows)])


def declared_width(max_length: Column) -> Column:
    """``varchar(3L)`` from a measured length, or ``varchar(max)`` beyond 21844.

    L is 256 for an all-NULL column, 128 below 64 characters, else the length.
    """
    L = (F.when(max_length.isNull(), F.lit(256))
         .when(max_length < 64, F.lit(128)).otherwise(max_length))
    return (F.when(L <= 21844, F.concat(F.lit("varchar("), (L * 3).cast("string"), F.lit(")")))
            .otherwise(F.lit("varchar(max)")))


def width_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: the longest value in characters and its declared type.

    A single aggregation measures every column (one pass, one tiny shuffle);
    ``stack`` unpivots the one result row.
    """
    aggs = [F.max(F.char_length(F.col(f"`{c}`").cast("string"))).alias(f"m{i}")
            for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', m{i}" for i, c in enumerate(columns))
    long = one.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, max_length)"))
    return long.select("column_name", F.col("max_length").cast("int").alias("max_length"),
                       declared_width(F.col("max_length")).alias("declared_type"))
