"""Incremental jobs on Structured Streaming.

Each job reads arriving files with a file stream, keeps its progress in a
checkpoint, and is run with ``trigger(availableNow=True)``: it processes
everything that has arrived, then stops, and a later run resumes where the
checkpoint left off.  Sinks are idempotent per micro-batch, so a batch that
is replayed after a failure changes nothing:

* the raw layer writes each batch into its own ``batch_id=<n>`` folder with
  overwrite, so a replay rewrites the same folder;
* keyed targets are upserted with a "newest version wins" merge, which gives
  the same result however often a batch is applied;
* running totals keep their per-key state (and the set of seen line ids) in
  the streaming state store, and each batch replaces the totals of the keys
  it updated.

Keyed targets are bucketed tables; a batch rewrites the buckets of its keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quayline.operators import conform, dedup
from quayline.sinks import lake
from quayline.sinks.keyed_table import KeyedTable


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None,
                archive_dir: str | None = None) -> DataFrame:
    """A stream of the files arriving under ``path``; optionally archive processed ones."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(path)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# --- landing -> raw, file by file ---------------------------------------------------

def landing_to_raw_stream(landed: DataFrame, raw_path: str, audit_path: str, checkpoint: str,
                          ori_cols_sequence: Sequence[str],
                          standard_columns: Sequence[str]) -> StreamingQuery:
    """Standardize each arriving landing file into the raw layer, exactly once.

    Each micro-batch is written to ``<raw_path>/batch_id=<n>/load_id=<L>/``
    and one audit row per processed file to ``<audit_path>/batch_id=<n>/``; a
    replayed batch overwrites both.  Spark archives a batch's files when the next
    batch begins, so the last ones wait for the next arrival.
    """
    raw = conform.landed_to_raw(landed, ori_cols_sequence, standard_columns)

    def write(batch: DataFrame, batch_id: int) -> None:
        started = lake.now_text()
        target = f"{raw_path}/batch_id={batch_id}"
        batch.hint("rebalance", "load_id").write.mode("overwrite").partitionBy("load_id") \
            .parquet(target)
        spark = batch.sparkSession
        per_file = (spark.read.parquet(target).groupBy("source_file", "load_id")
                    .agg(F.count(F.lit(1)).alias("row_count")))
        lake.write_audit(per_file.select(
            F.lit("raw").alias("layer"), F.col("source_file").alias("target"), "load_id",
            "row_count", F.lit("succeeded").alias("status"), F.lit(started).alias("started_at"),
            F.lit(lake.now_text()).alias("ended_at"), F.lit("stream_landing_to_raw")
            .alias("job_name"), F.lit(str(batch_id)).alias("run_id")),
            f"{audit_path}/batch_id={batch_id}", mode="overwrite")

    return (raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_stream_raw(spark: SparkSession, raw_path: str, columns: Sequence[str]) -> DataFrame:
    """The raw layer written by :func:`landing_to_raw_stream` (batch folders hidden)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns]
                          + [T.StructField("batch_id", T.LongType()),
                             T.StructField("load_id", T.StringType())])
    return spark.read.schema(schema).parquet(raw_path).drop("batch_id")


# --- keyed targets: newest version wins ----------------------------------------------

def latest_version_stream(records: DataFrame, table: KeyedTable, checkpoint: str,
                          order_cols: Sequence[str], prepare=None) -> StreamingQuery:
    """Keep ``table`` holding the newest version of each key as records stream in.

    The greatest ``order_cols`` win.  An older version arriving late never replaces
    a newer one, and applying the same rows twice changes nothing.
    """
    def newest(rows: DataFrame) -> DataFrame:
        return dedup.latest_per_key(rows, table.keys, order_cols)

    def write(batch: DataFrame, batch_id: int) -> None:
        staged = newest(prepare(batch) if prepare else batch)
        table.merge(staged, lambda current, new: newest(current.unionByName(new)))

    return (records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# --- running totals with redelivered lines ----------------------------------------

TOTAL_KEYS = ["year_month", "client_code", "product_code"]


def flow_totals(flows: DataFrame) -> DataFrame:
    """Totals of flow lines per month, client and product, each ``flow_id`` counted once."""
    return (flows.dropDuplicates(["flow_id"])
            .groupBy(*TOTAL_KEYS)
            .agg(F.sum("quantity").alias("quantity"),
                 F.count(F.lit(1)).alias("lines"),
                 F.max("loaded_at").alias("last_loaded_at")))


def flow_totals_stream(flows: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Keep ``table`` holding the totals of all flow lines as they stream in.

    ``dropDuplicates`` without a watermark keeps every seen ``flow_id`` in the
    state store, so a redelivered line is ignored whenever it arrives, and a
    late line updates the total of its own month.  Each batch emits the new
    totals of the keys it touched, which replace those keys in the table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, lambda current, new: dedup.upsert(current, new, TOTAL_KEYS))

    return (flow_totals(flows).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
