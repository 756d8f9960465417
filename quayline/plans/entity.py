"""Configuration-driven landing -> raw -> enriched runs for one entity.

An :class:`EntitySpec` holds what the entity configuration table says about a
source: landing format and parsing options, source and standard column names,
primary keys, optional ordered de-duplication and the soft-fail flag.  The
runner reads the landed files with the matching reader, standardizes them into
the raw layer, checks quality and enriches into the enriched layer; every
write is partitioned by load, so rerunning a load replaces only that load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayline.context import RunContext
from quayline.functions.text import load_id_from_path
from quayline.operators import dedup, quality
from quayline.plans import comment_lake
from quayline.sources import files


@dataclass(frozen=True)
class EntitySpec:
    domain: str
    entity: str
    landing_file_format: str = "csv"
    ori_cols_sequence: tuple[str, ...] = ()
    standard_columns: tuple[str, ...] = ()
    primary_keys: tuple[str, ...] = ()
    delimiter: str = ","
    is_header: bool = True
    skip_row: int = 0
    encoding: str = "utf-8"
    escape: str | None = "\\"
    row_tag: str | None = None
    sheet_name: str | None = None
    member_pattern: str | None = None
    schema: T.StructType | None = None
    is_soft_fail: bool = False
    merge_order_cols: tuple[str, ...] = ()
    source_system: str = "file"
    country: str = "CN"
    rules: tuple = field(default_factory=tuple)


def read_landing(spark: SparkSession, spec: EntitySpec, path: str) -> DataFrame:
    """Landed rows of ``spec`` under ``path`` with a ``file_path`` column."""
    fmt = spec.landing_file_format.lower()
    if fmt == "csv":
        return files.read_delimited(spark, path, spec.ori_cols_sequence, sep=spec.delimiter,
                                    escape=spec.escape, encoding=spec.encoding,
                                    skip_rows=spec.skip_row, header=spec.is_header)
    if fmt == "json":
        df = files.read_json_arrays(spark, path, spec.schema)
    elif fmt == "xml":
        df = files.read_xml(spark, path, spec.row_tag, spec.schema)
    elif fmt == "parquet":
        df = spark.read.schema(spec.schema).parquet(path) if spec.schema else \
            spark.read.parquet(path)
    elif fmt == "zip":
        return files.read_zip_members(spark, path, spec.member_pattern, spec.schema,
                                      sep=spec.delimiter, escape=spec.escape,
                                      encoding=spec.encoding, header=spec.is_header,
                                      with_archive=True)
    elif fmt in ("excel", "xlsx"):
        return files.read_excel(spark, path, spec.sheet_name, spec.skip_row, spec.schema,
                                with_file=True)
    else:
        raise ValueError(f"unsupported landing format {spec.landing_file_format!r}")
    return df.withColumn("file_path", F.col("_metadata.file_path"))


def run_landing_to_enriched(spark: SparkSession, spec: EntitySpec, landing_path: str,
                            lake_root: str, ctx: RunContext,
                            rules: Sequence[quality.Rule] | None = None) -> dict:
    """Land ``landing_path`` into the raw and enriched layers of ``spec``'s entity.

    Returns the raw run status and the layer paths.  With ``merge_order_cols``
    the enriched input keeps one row per primary key (greatest order values).
    """
    base = f"{lake_root}/{spec.domain}/{spec.entity}"
    landed = read_landing(spark, spec, landing_path)
    ori = list(spec.ori_cols_sequence)
    std = list(spec.standard_columns or spec.ori_cols_sequence)
    status = comment_lake.run_landing_to_raw(spark, landed, f"{base}/raw", f"{base}/audit",
                                             ori, std, ctx, spec.is_soft_fail)
    if status == "skipped":
        return {"status": status, "raw": f"{base}/raw", "enriched": None}
    raw_schema = T.StructType([T.StructField(c, T.StringType()) for c in std]
                              + [T.StructField("source_file", T.StringType()),
                                 T.StructField("load_id", T.StringType())])
    loads = landed.select(load_id_from_path("file_path").alias("load_id")).distinct()
    raw = spark.read.schema(raw_schema).parquet(f"{base}/raw").join(
        loads, "load_id", "left_semi").select(*raw_schema.fieldNames())
    if spec.merge_order_cols and spec.primary_keys:
        raw = dedup.latest_per_key(raw, list(spec.primary_keys), list(spec.merge_order_cols))
    enrich_ctx = RunContext(job_name=ctx.job_name, run_id=ctx.run_id, run_time=ctx.run_time,
                            source_system=spec.source_system, country=spec.country,
                            zone=ctx.zone)
    comment_lake.run_raw_to_enriched(
        spark, raw, f"{base}/enriched", f"{base}/quarantine", f"{base}/audit", list(spec.primary_keys), enrich_ctx,
        list(rules) if rules is not None else list(spec.rules))
    return {"status": status, "raw": f"{base}/raw", "enriched": f"{base}/enriched"}
