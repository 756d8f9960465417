"""Second chances for quarantined comment rows.

Many rows fail the quality rules by spelling only: a padded id, a status of ``1.0``, a
date with slashes.  They are repaired, checked by the same rules again and, if they
pass now, moved to the enriched layer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayline.context import RunContext
from quayline.operators import conform, quality
from quayline.plans import comment_lake
from quayline.session import work_dir
from quayline.sinks import lake
from quayline.sources.lake import read_if_present


def comment_repairs() -> dict[str, Column]:
    """Repaired values of the columns that the comment rules check."""
    def whole(column: str) -> Column:
        return F.regexp_replace(F.trim(column), r"^([0-9]+)\.0+$", "$1")

    slashes = r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})$"
    return {"id": whole("id"), "status": whole("status"),
            "created_at": F.regexp_replace(F.trim("created_at"), slashes, "$1-$2-$3 $4")}


def _record_id(columns: Sequence[str]) -> Column:
    """An id in UUID form from the row and its number among equal rows, so that a row
    has the same one however often it is returned."""
    content = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    number = F.row_number().over(Window.partitionBy(*columns).orderBy(F.lit(0)))
    return F.regexp_replace(F.md5(F.concat_ws("#", content, number)),
                            "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def reprocess(spark: SparkSession, enriched_path: str, quarantine_path: str, repairs: dict[str, Column],
              rules: Sequence[quality.Rule], primary_keys: Sequence[str], ctx: RunContext) -> DataFrame:
    """Repair the quarantined rows and return those that pass to the enriched layer.

    The others stay in quarantine, repaired, with the rules that they still fail.
    Returned rows are added before the quarantine is rewritten, and only if they are
    not there yet, so a run that was stopped midway can be started again.  Returns all
    rows with ``failed_rules``; an empty list means that the row went back.
    """
    schema = T.StructType([*comment_lake.RAW_SCHEMA.fields, T.StructField("failed_rules", T.ArrayType(T.StringType()))])
    held = read_if_present(spark, quarantine_path, schema)
    if held is None:
        return spark.createDataFrame([], schema)
    columns = comment_lake.RAW_SCHEMA.fieldNames()
    staged = f"{work_dir(spark, 'reprocess')}/checked"
    quality.with_failures(held.select(*columns).withColumns(repairs), rules).write.parquet(staged)
    checked = spark.read.schema(schema).parquet(staged)

    passing = checked.where(F.size("failed_rules") == 0).select(*columns)
    returned = conform.enrich(passing, primary_keys, ctx).withColumn("sys_record_id", _record_id(columns))
    there = read_if_present(spark, enriched_path, "sys_record_id string")
    if there is not None:
        returned = returned.join(there, "sys_record_id", "left_anti")
    lake.write_by(returned.select(*comment_lake.ENRICHED_COLUMNS), enriched_path, "load_id")
    left = lake.write_loads(checked.where(F.size("failed_rules") > 0), quarantine_path)
    loads = {r.load_id for r in passing.select("load_id").distinct().collect()}
    lake.clear_loads(spark, quarantine_path, loads - left)
    return checked


def quarantine_reprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed comments that the enriched layer quarantines, after their repair."""
    out = work_dir(spark, "quarantine_reprocess")
    ctx = RunContext(job_name="quarantine_reprocess")
    paths = f"{out}/enriched", f"{out}/quarantine"
    comment_lake.run_raw_to_enriched(spark, comment_lake.raw_rows(spark, tables_dir), *paths, f"{out}/audit", ["id"], ctx)
    return reprocess(spark, *paths, comment_repairs(), comment_lake.enriched_rules(), ["id"], ctx)


QUARANTINE_REPROCESS_SQL = r"""
WITH l AS (SELECT * EXCLUDE (file_path), file_path AS source_file,
                  regexp_extract(file_path, '(?:/|load_id=)([0-9]{14})/', 1) AS load_id FROM landed_comments),
q AS (SELECT * FROM l WHERE NOT (
        coalesce(regexp_full_match(id, '[0-9]+'), false) AND coalesce(trim(status) IN ('0', '1', '2'), false)
        AND coalesce(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))),
r AS (SELECT * REPLACE (
        regexp_replace(trim(id), '^([0-9]+)\.0+$', '\1') AS id,
        regexp_replace(trim(status), '^([0-9]+)\.0+$', '\1') AS status,
        regexp_replace(trim(created_at), '^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})$',
                       '\1-\2-\3 \4') AS created_at) FROM q)
SELECT *, list_filter([
    CASE WHEN coalesce(regexp_full_match(id, '[0-9]+'), false) THEN NULL ELSE 'id_digits' END,
    CASE WHEN coalesce(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
         THEN NULL ELSE 'created_at_format' END,
    CASE WHEN coalesce(status IN ('0', '1', '2'), false) THEN NULL ELSE 'status_set' END],
  lambda x: x IS NOT NULL) AS failed_rules
FROM r
"""
