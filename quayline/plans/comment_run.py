"""All landed comment loads through the raw, enriched and model layers.

Faults are data: the run first reads the columns and row counts of every load from
its files' metadata, sets the loads with a wrong column count aside and takes all
others through each layer together.  If a layer still fails, it is tried again on
halves of its loads until the broken ones stand alone.  The log gets the outcome of
each load in each layer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayline.context import RunContext
from quayline.operators import conform, quality
from quayline.plans import comment_lake
from quayline.sinks import lake
from quayline.sources.files import listed, opened
from quayline.sources.lake import listed_together

LOG = "load_id string, layer string, status string, rows_in long, rows_out long, error string"


def _footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found = []
        for path in pdf["path"]:
            with opened(path) as stream:
                footer = pq.ParquetFile(stream)
                found.append((path, footer.schema_arrow.names, footer.metadata.num_rows))
        yield pd.DataFrame(found, columns=["path", "columns", "rows"])


def landed_loads(spark: SparkSession, landing: str) -> dict[str, tuple[int, int]]:
    """The number of columns and rows of each load folder, from its files' metadata."""
    files = listed(spark, landing, "*.parquet").mapInPandas(_footers, "path string, columns array<string>, rows long")
    loads = files.groupBy(F.regexp_extract("path", r"/load_id=([^/]+)/", 1).alias("load_id")) \
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("columns")))).alias("columns"), F.sum("rows").alias("rows"))
    return {r.load_id: (r.columns, r.rows) for r in loads.collect()}


def isolate_faults(loads: Sequence[str], work: Callable[[list[str]], None]) -> dict[str, str]:
    """Do ``work`` for all loads; returns the message of each load that it fails for.

    A failure of several loads is looked for in both halves, so a few broken loads
    cost a few more runs and the others are done all the same.
    """
    loads = sorted(loads)
    if not loads:
        return {}
    try:
        work(loads)
        return {}
    except Exception as error:
        if len(loads) == 1:
            return {loads[0]: str(error).strip().split("\n")[0]}
    half = len(loads) // 2
    return isolate_faults(loads[:half], work) | isolate_faults(loads[half:], work)


def run_comment_loads(spark: SparkSession, landing: str, root: str, ctx: RunContext,
                      rules: Sequence[quality.Rule] | None = None) -> DataFrame:
    """Take every load under ``landing`` (``load_id=<stamp>`` folders of Parquet files)
    through the layers under ``root``: ``raw``, ``enriched`` with ``quarantine``, and
    ``model``.  The first three are partitioned by the loads' day.

    Returns the rows it appends to ``<root>/log``: per load and layer the status, the
    rows the layer received and wrote, and the error of a failed one.  A load that
    fails has no rows in that layer and the following ones.  Running the same loads
    again changes no layer, apart from fresh record ids.
    """
    rules = comment_lake.enriched_rules() if rules is None else rules
    columns = comment_lake.COMMENT_COLUMNS
    found = landed_loads(spark, landing)
    expected = len(columns) + 1  # and the path of the landed file
    broken = {load: f"column count mismatch: {have - 1} landed columns, {expected - 1} expected"
              for load, (have, _) in found.items() if have != expected}
    landed_schema, enriched_schema = (T.StructType([T.StructField(c, T.StringType()) for c in names])
                                      for names in ([*columns, "file_path", "load_id"], comment_lake.ENRICHED_COLUMNS))
    paths = {name: f"{root}/{name}" for name in ("raw", "enriched", "quarantine", "model")}

    def to_raw(loads: list[str]) -> None:
        with listed_together(spark):
            landed = spark.read.schema(landed_schema).parquet(landing).where(F.col("load_id").isin(loads))
        lake.replace_loads(conform.landed_to_raw(landed, columns, columns), paths["raw"], loads)

    def to_enriched(loads: list[str]) -> None:
        comment_lake.run_raw_to_enriched(
            spark, lake.read_loads(spark, paths["raw"], comment_lake.RAW_SCHEMA, loads), paths["enriched"],
            paths["quarantine"], f"{root}/audit", ["id"], ctx, rules, loads)

    def to_model(loads: list[str]) -> None:
        comment_lake.apply_loads_to_model(
            comment_lake.model_table(spark, paths["model"]),
            comment_lake.model_rows(lake.read_loads(spark, paths["enriched"], enriched_schema, loads), ctx))

    log, rows = [], {load: count for load, (_, count) in found.items()}
    for name, work in (("raw", to_raw), ("enriched", to_enriched), ("model", to_model)):
        broken |= isolate_faults([load for load, count in rows.items() if count and load not in broken], work)
        good = [load for load, count in rows.items() if count and load not in broken]
        # A load's rows replace those of its ids, so the model takes all that it gets.
        written = {load: rows[load] for load in good} if name == "model" else \
            {r.load_id: r.row_count for r in lake.load_counts(spark, paths[name], good).collect()}
        log += [(load, name, "failed" if load in broken else "succeeded" if count else "skipped",
                 count, written.get(load, 0), broken.get(load)) for load, count in rows.items()]
        for side in {"raw": ("raw", "enriched", "quarantine"), "enriched": ("enriched", "quarantine")}.get(name, ()):
            lake.remove_loads(spark, paths[side], broken)
        rows, broken = {load: written.get(load, 0) for load in rows}, {}
    spark.createDataFrame(log, LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")
    return spark.createDataFrame(log, LOG)
