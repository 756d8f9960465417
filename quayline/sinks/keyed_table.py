"""Tables that are changed by key, batch after batch.

Rows are dealt into buckets by the hash of their key.  A merge rewrites only the
buckets whose keys the batch holds: it writes them to a new folder and then adds
one small file to the table's manifest, which says for each bucket in which folder
its rows are.  So a small batch costs a few buckets, whatever the table's size, and
a merge that stops midway leaves the table as it was.

    <root>/manifest/            which folder holds each bucket since which version
    <root>/rows/_commit=<id>/_bucket=<n>/

Folders of earlier versions stay for readers that are still at work; clearing them
is left to the storage's retention.  One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayline.sources.lake import read_if_present

MANIFEST = "version long, bucket int, commit string, buckets int"


@dataclass
class KeyedTable:
    """A bucketed table under ``root`` with rows of ``schema``.

    ``buckets`` counts when the table is first written; later the manifest's number
    holds.  Choose it so that a bucket is a few hundred megabytes.
    """
    spark: SparkSession
    root: str
    schema: T.StructType
    keys: Sequence[str]
    buckets: int = 64

    def _state(self) -> tuple[int, dict[int, str]]:
        """The newest version and the folder of each bucket that was ever written."""
        log = read_if_present(self.spark, f"{self.root}/manifest", MANIFEST)
        rows = log.groupBy("bucket").agg(F.max("version").alias("version"), F.max_by("commit", "version"),
                                         F.max("buckets")).collect() if log else []
        if rows:
            self.buckets = rows[0][3]
        return max((r.version for r in rows), default=0), {r.bucket: r[2] for r in rows}

    def _rows(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        of_commit = defaultdict(list)
        for bucket, commit in folders.items():
            of_commit[commit].append(bucket)
        current = [(F.col("_commit") == commit) & F.col("_bucket").isin(held) for commit, held in of_commit.items()]
        base = f"{self.root}/rows"
        return self.spark.read.schema(T.StructType([*self.schema, T.StructField("_commit", T.StringType()),
                                                    T.StructField("_bucket", T.IntegerType())])) \
            .option("basePath", base).parquet(*(f"{base}/_commit={commit}" for commit in of_commit)) \
            .where(reduce(Column.__or__, current)).select(*self.schema.fieldNames())

    def rows(self) -> DataFrame:
        """The table as of now."""
        return self._rows(self._state()[1])

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the rows of the batch's buckets by ``combine(those rows, batch)``.

        ``combine`` must decide key by key.  Returns the buckets rewritten; an
        empty batch rewrites none.
        """
        version, folders = self._state()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        batch = batch.select(*self.schema.fieldNames()).persist()
        try:
            touched = sorted(r[0] for r in batch.select(bucket).distinct().collect())
            if touched:
                commit = uuid.uuid4().hex
                old = self._rows({b: folders[b] for b in touched if b in folders})
                combine(old, batch).select(*self.schema.fieldNames(), bucket.alias("_bucket")) \
                    .hint("rebalance", "_bucket").write.partitionBy("_bucket") \
                    .parquet(f"{self.root}/rows/_commit={commit}")
                self.spark.createDataFrame([(version + 1, b, commit, self.buckets) for b in touched], MANIFEST) \
                    .coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
        finally:
            batch.unpersist()
        return touched
