"""The enriched comment layer, kept up to date from a stream of raw files.

Each micro-batch is one write to ``<root>/rows/batch_id=<n>/``, which holds both the
rows that pass the quality rules and the quarantined ones, so the two can't get out
of step.  A ledger of the files counted so far goes to ``<root>/files/batch_id=<n>/``
afterwards.  A batch that is run again after a stop overwrites its own two folders.
A file that an earlier batch has counted, or that comes twice in one batch, adds
nothing, while repeated rows within a file stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quayline.context import RunContext
from quayline.operators import conform, quality
from quayline.sinks import lake
from quayline.sources.lake import read_if_present

ENRICHED, QUARANTINE = "enriched", "quarantine"
LEDGER = ("source_file string, load_id string, enriched long, quarantined long, job_name string, run_id string, "
          "counted_at string, batch_id long")


def _counted_once(batch: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """The batch's rows of files not counted before, each from its first delivery."""
    chosen = batch.groupBy("source_file").agg(F.min("delivery").alias("delivery"))
    if ledger is not None:
        chosen = chosen.join(ledger.select("source_file"), "source_file", "left_anti")
    return batch.join(chosen, ["source_file", "delivery"], "left_semi").drop("delivery")


def enriched_layer_stream(raw: DataFrame, root: str, checkpoint: str, rules: Sequence[quality.Rule],
                          primary_keys: Sequence[str], ctx: RunContext) -> StreamingQuery:
    """Check, enrich and store the rows of a stream of raw files.

    ``raw`` is a file stream whose rows name the landed file they came from in
    ``source_file``; a delivered file holds all rows of its landed files.
    Read the results with :func:`layer` and :func:`counted_files`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = read_if_present(spark, f"{root}/files", LEDGER)
        fresh = _counted_once(batch, None if known is None else known.where(F.col("batch_id") < batch_id))
        checked = quality.with_failures(conform.enrich(fresh, primary_keys, ctx), rules)
        side = F.when(F.size("failed_rules") == 0, ENRICHED).otherwise(QUARANTINE)
        rows = f"{root}/rows/batch_id={batch_id}"
        lake.write_by(checked.withColumn("layer", side), rows, "layer", "load_id", mode="overwrite")
        written = spark.read.schema("source_file string, layer string, load_id string").parquet(rows)
        written.groupBy("source_file", "load_id").agg(
            F.count_if(F.col("layer") == ENRICHED).alias("enriched"),
            F.count_if(F.col("layer") == QUARANTINE).alias("quarantined"),
            F.lit(ctx.job_name).alias("job_name"), F.lit(ctx.run_id).alias("run_id"),
            F.lit(lake.now_text()).alias("counted_at")) \
            .write.mode("overwrite").parquet(f"{root}/files/batch_id={batch_id}")

    return (raw.withColumn("delivery", F.col("_metadata.file_path"))
            .writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def layer(spark: SparkSession, root: str, name: str, columns: Sequence[str]) -> DataFrame:
    """The rows of one layer: ``enriched``, or ``quarantine`` with ``failed_rules``."""
    text = [T.StructField(c, T.StringType()) for c in columns]
    failed = [T.StructField("failed_rules", T.ArrayType(T.StringType()))] if name == QUARANTINE else []
    rows = read_if_present(spark, f"{root}/rows", T.StructType([*text, *failed, T.StructField("layer", T.StringType())]))
    if rows is None:
        return spark.createDataFrame([], T.StructType([*text, *failed]))
    return rows.where(F.col("layer") == name).select(*columns, *(f.name for f in failed))


def counted_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed file: its rows in either layer and the run that counted them."""
    rows = read_if_present(spark, f"{root}/files", LEDGER)
    return spark.createDataFrame([], LEDGER) if rows is None else rows
