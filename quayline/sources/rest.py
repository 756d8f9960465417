"""Paged REST sources, fetched in parallel Spark tasks.

The caller supplies a *transport*: a picklable object whose ``get(request)``
returns one page envelope as a dict (it may raise :class:`TransientError`
or :class:`SignatureExpired`), plus an optional *signer* whose ``sign(request)``
adds credentials and ``renew()`` replaces an expired signature.  HTTP, auth
schemes and proxies live in the transport; this module plans and runs the
requests:

1. a first Spark job asks every key for its first page, which also tells the
   reported total and how many records the server puts on a page; a key without a
   total is read page after page until one is empty;
2. a second job spreads the other expected pages of all keys over tasks, so a key
   with many pages is fetched by many tasks;
3. keys that fall short of their total, as when later pages are shorter than the
   first, are read on until it is reached or a page is empty.

Each job lands its records as JSON text in the shared folder, so every record is
fetched once, whatever is done with the result.  A page is retried a bounded number
of times, and a retried task fetches its pages again and replaces what it had.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayline.session import work_dir


class TransientError(Exception):
    """A failed request worth retrying (timeouts, 5xx, throttling)."""


class SignatureExpired(Exception):
    """The request signature is no longer accepted; renew it and retry."""


@dataclass(frozen=True)
class PagingSpec:
    page_size: int = 1000
    records_field: str = "data"
    total_field: str = "paging.total"
    max_attempts: int = 10
    retry_wait_s: float = 5.0
    first_page: int = 1


def _dig(envelope: dict, dotted: str):
    v = envelope
    for part in dotted.split("."):
        if not isinstance(v, dict):
            return None
        v = v.get(part)
    return v


def fetch_page(transport, signer, request: dict, spec: PagingSpec) -> dict:
    """One page with bounded attempts; an expired signature is renewed first."""
    attempt = 0
    while True:
        signed = signer.sign(dict(request)) if signer is not None else request
        try:
            return transport.get(signed)
        except SignatureExpired:
            attempt += 1
            if signer is None or attempt >= spec.max_attempts:
                raise
            signer.renew()
        except TransientError:
            attempt += 1
            if attempt >= spec.max_attempts:
                raise
            time.sleep(spec.retry_wait_s)


def _pages(transport, signer, key_cols: Sequence[str], spec: PagingSpec):
    """Records of each request: a key, its first ``page``, and how many records are
    still ``wanted`` (-1: as many as the total or an empty page will tell)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for *key, page, wanted in pdf[[*key_cols, "page", "wanted"]].itertuples(index=False):
                key = dict(zip(key_cols, key))
                while wanted:
                    env = fetch_page(transport, signer, dict(key, page=int(page), size=spec.page_size), spec)
                    items, total = _dig(env, spec.records_field) or [], _dig(env, spec.total_field)
                    if not items:
                        break
                    yield pd.DataFrame({
                        **{c: [v] * len(items) for c, v in key.items()}, "page": page, "position": range(len(items)),
                        "record": [json.dumps(item, ensure_ascii=False) for item in items],
                        "total": -1 if total is None else int(total)})
                    page += 1
                    wanted = max(0, wanted - len(items)) if wanted > 0 else 0 if total is not None else -1
    return run


def keyed_paged_scan(spark: SparkSession, keys: DataFrame, transport, schema: T.StructType,
                     spec: PagingSpec = PagingSpec(), signer=None,
                     partitions: int | None = None) -> DataFrame:
    """Every record of one paged endpoint per row of ``keys``.

    The transport gets the key values as text, a NULL as None.  Returns the key
    columns with their own types, ``page``, ``position`` and the record's fields,
    read from where they were landed.  Keys with no records add no rows.
    """
    key_cols, key_types = keys.columns, dict(keys.dtypes)
    text = ", ".join(f"`{c}` string" for c in key_cols)
    landed_schema = f"{text}, page int, position int, record string, total long"
    n = partitions or spark.sparkContext.defaultParallelism
    landing = work_dir(spark, "pages")

    def land(requests: DataFrame, part: str) -> DataFrame:
        requests.repartition(n).mapInPandas(_pages(transport, signer, key_cols, spec), landed_schema) \
            .write.parquet(f"{landing}/{part}")
        return spark.read.schema(landed_schema).parquet(f"{landing}/{part}")

    first = land(keys.select(*[F.col(c).cast("string").alias(c) for c in key_cols],
                             F.lit(spec.first_page).alias("page"), F.lit(-1).alias("wanted")), "first")
    planned = F.ceil(F.col("total") / F.col("size")) + spec.first_page - 1
    open_keys = first.where("total >= 0").groupBy(*key_cols) \
        .agg(F.max("total").alias("total"), F.count("*").alias("size")).where("total > size") \
        .withColumn("last", planned.cast("int"))
    rest = land(open_keys.select(*key_cols, F.explode(F.sequence(F.lit(spec.first_page + 1), "last")).alias("page"),
                                 F.lit(-1).alias("wanted")), "planned")
    fetched = first.unionByName(rest).where("total >= 0").groupBy(*key_cols) \
        .agg(F.max("total").alias("total"), F.count("*").alias("fetched"),
             F.max(F.when(F.col("page") == spec.first_page, F.col("position")) + 1).alias("size")) \
        .where("fetched < total")
    more = land(fetched.select(*key_cols, (planned + 1).cast("int").alias("page"),
                               (F.col("total") - F.col("fetched")).alias("wanted")), "more")
    parsed = F.from_json("record", schema)
    return first.unionByName(rest).unionByName(more).select(
        *[F.col(c).cast(key_types[c]).alias(c) for c in key_cols], "page", "position",
        *[parsed[f.name].alias(f.name) for f in schema.fields])


def paged_scan(spark: SparkSession, transport, schema: T.StructType,
               spec: PagingSpec = PagingSpec(), signer=None,
               partitions: int | None = None) -> DataFrame:
    """Every record of a single paged endpoint."""
    keys = spark.createDataFrame([("all",)], "endpoint string")
    return keyed_paged_scan(spark, keys, transport, schema, spec, signer, partitions) \
        .drop("endpoint")


def backfill_requests(spark: SparkSession, start: str, end: str, step_days: int = 6) -> DataFrame:
    """Half-open request windows ``[start + k*step, min(start + (k+1)*step, end))``.

    The table of windows is generated by Spark and can be the key table of
    :func:`keyed_paged_scan`, one paged fetch per window.
    """
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    starts = F.sequence(s, F.date_sub(e, 1), F.expr(f"INTERVAL {step_days} DAYS"))
    w = spark.range(1).select(F.posexplode(starts).alias("k", "window_start"))
    return w.select((F.col("k") + 1).alias("window_no"), "window_start",
                    F.least(F.date_add("window_start", step_days), e).alias("window_end"))
