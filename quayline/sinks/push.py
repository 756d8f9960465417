"""Pushing exported rows to a CRM bulk interface, with per-row results.

The caller supplies a picklable *sender* whose ``send(records)`` takes a
list of dicts (each with an ``_idempotency_key``) and returns one
``(success, error)`` pair per record.  Rows are sent from
``concurrency`` parallel tasks; every per-row result is written once to a
results table and the totals are computed from it.  The idempotency key is a
hash of the row, so a retried task re-sends the same keys and a CRM that
upserts on them does not duplicate records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = ("idempotency_key string, record_id string, success boolean, error string")


class BulkPushError(RuntimeError):
    """Some records were rejected; ``rejections`` lists every one of them."""

    def __init__(self, rejected: int, rejections: DataFrame, results_path: str):
        self.rejected = rejected
        self.rejections = rejections
        super().__init__(f"{rejected} records rejected; {results_path} lists them with their errors")


def _sender(sender, id_col: str, batch_size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size]
                records = chunk.drop(columns=["_idempotency_key"]).to_dict("records")
                for r, k in zip(records, chunk["_idempotency_key"]):
                    r["_idempotency_key"] = k
                results = sender.send(records)
                yield pd.DataFrame({
                    "idempotency_key": list(chunk["_idempotency_key"]),
                    "record_id": [None if pd.isna(v) else str(v) for v in chunk[id_col]],
                    "success": [bool(ok) for ok, _ in results],
                    "error": [err for _, err in results]})
    return run


def bulk_push(spark: SparkSession, df: DataFrame, sender, results_path: str, id_col: str,
              concurrency: int = 8, batch_size: int = 10000) -> DataFrame:
    """Send ``df`` in ``concurrency`` parallel streams; return accepted/rejected totals.

    Raises :class:`BulkPushError` when any record is rejected; the error holds all
    rejected ``record_id`` and ``error`` pairs as rows of the results table.
    """
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    keyed = text.withColumn("_idempotency_key", F.sha2(F.to_json(F.struct(*text.columns)), 256))
    results = keyed.repartition(concurrency).mapInPandas(_sender(sender, id_col, batch_size),
                                                         RESULT_SCHEMA)
    results.write.mode("errorifexists").parquet(results_path)
    written = spark.read.parquet(results_path)
    totals = written.agg(F.count(F.when(F.col("success"), 1)).alias("accepted"),
                         F.count(F.when(~F.col("success"), 1)).alias("rejected"))
    rejected = totals.first().rejected
    if rejected:
        raise BulkPushError(rejected, written.where(~F.col("success")).select("record_id", "error"), results_path)
    return totals
