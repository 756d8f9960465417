"""Jobs over the landed community-comment table: raw, enriched and model layers.

The landed table holds every column as text plus the landing ``file_path``;
its 14-digit load stamp names the batch.  The jobs standardize landings into
a load-partitioned raw layer, check quality and enrich, type and upsert into
the model, profile widths, pick pending loads, audit loads and compare states.
Jobs with side effects write under the session's shared work folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayline.context import RunContext
from quayline.functions.text import NULL_TOKENS, load_id_from_path, parse_datetime
from quayline.operators import compare, conform, dedup, quality, typed
from quayline.session import work_dir
from quayline.sinks import lake
from quayline.sinks.keyed_table import KeyedTable
from quayline.sources.tables import read_table

# The landed comment columns, in table order.
COMMENT_COLUMNS = ["id", "content_id", "type", "user_id", "openid", "comment", "zan", "status",
                   "approver_id", "approver_time", "created_at", "updated_at", "unionid"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in
                           COMMENT_COLUMNS + ["source_file", "load_id"]])


def enriched_rules() -> list[quality.Rule]:
    """Quality rules whose failures the enriched layer quarantines."""
    return [
        quality.matches("id_digits", "id", r"^[0-9]+$"),
        quality.datetime_text("created_at_format", "created_at"),
        quality.in_set("status_set", "status", ["0", "1", "2"]),
    ]


def reported_rules() -> list[quality.Rule]:
    """The enriched rules plus an update-time check that is reported only."""
    return enriched_rules() + [quality.datetime_text("updated_at_format", "updated_at")]


# The typed model of a comment.
MODEL_SPEC = [
    typed.TypedColumn("id", "varchar(64)"),
    typed.TypedColumn("content_id", "int"),
    typed.TypedColumn("type", "int"),
    typed.TypedColumn("user_id", "bigint"),
    typed.TypedColumn("openid", "varchar(64)"),
    typed.TypedColumn("comment", "varchar(max)"),
    typed.TypedColumn("zan", "int"),
    typed.TypedColumn("status", "int"),
    typed.TypedColumn("approver_id", "int"),
    typed.TypedColumn("approver_time", "timestamp"),
    typed.TypedColumn("created_at", "timestamp"),
    typed.TypedColumn("updated_at", "timestamp"),
    typed.TypedColumn("unionid", "varchar(64)"),
    typed.TypedColumn("load_id", "varchar(14)"),
]


def landed_with_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed comments with ``load_id`` taken from each row's file path."""
    landed = read_table(spark, tables_dir, "landed_comments")
    return landed.withColumn("load_id", load_id_from_path("file_path"))


# --- landing -> raw -------------------------------------------------------

class EmptyLoadError(RuntimeError):
    pass


def run_landing_to_raw(spark: SparkSession, landed: DataFrame, raw_path: str, audit_path: str,
                       ori_cols_sequence: Sequence[str], standard_columns: Sequence[str],
                       ctx: RunContext, soft_fail: bool = False) -> str:
    """Standardize ``landed`` into ``raw_path`` (partitioned by load) and audit it.

    Returns ``'succeeded'`` or ``'skipped'``.  An empty landing raises
    :class:`EmptyLoadError`, or under ``soft_fail`` logs a ``skipped`` row.
    """
    started = lake.now_text()
    raw = conform.landed_to_raw(landed, ori_cols_sequence, standard_columns)
    if raw.isEmpty():
        if not soft_fail:
            raise EmptyLoadError("landing holds no rows")
        lake.append_audit(spark, audit_path, [dict(
            layer="raw", target=raw_path, load_id=None, row_count=0, status="skipped",
            started_at=started, ended_at=lake.now_text(), job_name=ctx.job_name,
            run_id=ctx.run_id)])
        return "skipped"
    counts = lake.load_counts(spark, raw_path, lake.write_loads(raw, raw_path))
    lake.append_audit(spark, audit_path, lake.audit_rows_from_counts(
        counts, "raw", raw_path, "succeeded", started, lake.now_text(), ctx.job_name,
        ctx.run_id))
    return "succeeded"


def landing_to_raw(spark: SparkSession, tables_dir: str,
                   ori_cols_sequence: Sequence[str] = tuple(COMMENT_COLUMNS),
                   standard_columns: Sequence[str] | None = None,
                   soft_fail: bool = False) -> DataFrame:
    """Landed comments standardized into a load-partitioned raw layer, read back."""
    std = list(standard_columns or ori_cols_sequence)
    out = work_dir(spark, "landing_to_raw")
    ctx = RunContext(job_name="landing_to_raw")
    landed = read_table(spark, tables_dir, "landed_comments")
    run_landing_to_raw(spark, landed, f"{out}/raw", f"{out}/audit", list(ori_cols_sequence),
                       std, ctx, soft_fail)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in std + ["source_file",
                                                                           "load_id"]])
    return lake.read_load_partitions(spark, f"{out}/raw", schema).select(*schema.fieldNames())


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = read_table(spark, tables_dir, "landed_comments")
    return conform.landed_to_raw(landed, COMMENT_COLUMNS, COMMENT_COLUMNS)


# --- raw -> enriched ------------------------------------------------------

ENRICHED_COLUMNS = COMMENT_COLUMNS + ["source_file", "load_id", "sys_record_id",
                                      "sys_primary_key", "sys_created_dt", "sys_created_by",
                                      "sys_created_id", "sys_data_source", "sys_tenant",
                                      "sys_delete_flag", "sys_src_modified_dt"]


def run_raw_to_enriched(spark: SparkSession, raw: DataFrame, enriched_path: str,
                        quarantine_path: str, audit_path: str, primary_keys: Sequence[str],
                        ctx: RunContext, rules: Sequence[quality.Rule] | None = None,
                        loads: Sequence[str] | None = None) -> None:
    """Split ``raw`` by the quality rules; enrich and write the valid rows.

    Valid rows go to ``enriched_path`` and failing rows, with their failed
    rule names, to ``quarantine_path``; both partitioned by load so a rerun
    replaces its own loads on both sides and no others.  Without ``rules``
    (None) the comment rules hold.  Every load gets an audit row with its valid
    rows, also if there are none; a failed run is logged before the error goes on.
    If ``raw`` is known to hold just ``loads``, both sides are partitioned by day instead.
    """
    started = lake.now_text()
    try:
        valid, bad = quality.split(raw, enriched_rules() if rules is None else rules)
        enriched = conform.enrich(valid, primary_keys, ctx)
        if loads is None:
            passed, failed = lake.write_loads(enriched, enriched_path), lake.write_loads(bad, quarantine_path)
            lake.clear_loads(spark, enriched_path, failed - passed)
            lake.clear_loads(spark, quarantine_path, passed - failed)
            loads = passed | failed
        else:
            lake.replace_loads(enriched, enriched_path, loads)
            lake.replace_loads(bad, quarantine_path, loads)
        counts = lake.load_counts(spark, enriched_path, loads)
        lake.append_audit(spark, audit_path, lake.audit_rows_from_counts(
            counts, "enriched", enriched_path, "succeeded", started, lake.now_text(),
            ctx.job_name, ctx.run_id))
    except Exception:
        lake.append_audit(spark, audit_path, [dict(
            layer="enriched", target=enriched_path, load_id=None, row_count=None, status="failed",
            started_at=started, ended_at=lake.now_text(), job_name=ctx.job_name, run_id=ctx.run_id)])
        raise


def raw_to_enriched(spark: SparkSession, tables_dir: str,
                    primary_keys: Sequence[str] = ("id",)) -> DataFrame:
    """Quality-checked comments with record id, key hash and system columns."""
    out = work_dir(spark, "raw_to_enriched")
    ctx = RunContext(job_name="raw_to_enriched")
    run_raw_to_enriched(spark, raw_rows(spark, tables_dir), f"{out}/enriched",
                        f"{out}/quarantine", f"{out}/audit", list(primary_keys), ctx)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ENRICHED_COLUMNS])
    return lake.read_load_partitions(spark, f"{out}/enriched", schema).select(*ENRICHED_COLUMNS)


# --- enriched -> model ----------------------------------------------------

def model_rows(landed: DataFrame, ctx: RunContext, keep: Sequence[str] = ()) -> DataFrame:
    """Typed model rows with audit stamps (null tokens first become NULL)."""
    typed_df = typed.typed_projection(landed, MODEL_SPEC, NULL_TOKENS, keep)
    run_ts = F.lit(ctx.run_time).cast("timestamp_ntz")
    return typed_df.withColumns({"insert_dt": run_ts, "insert_user": F.lit(ctx.job_name),
                                 "update_dt": run_ts, "update_user": F.lit(ctx.job_name)})


_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
                "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType()}

def typed_with_order_text(landed: DataFrame) -> DataFrame:
    """Typed model rows of landed comments plus ``updated_text``, the raw update text.

    Streams that keep the newest row per id order versions by load and then
    by this text, as landed.
    """
    with_load = (landed.withColumn("load_id", load_id_from_path("file_path"))
                 .withColumn("updated_text", F.col("updated_at")))
    return model_rows(with_load, RunContext(job_name="enriched_to_model"), keep=["updated_text"])


MODEL_SCHEMA = T.StructType(
    [T.StructField(c.name, _SPARK_TYPES[typed.warehouse_type_to_spark(c.type_name)])
     for c in MODEL_SPEC]
    + [T.StructField("insert_dt", T.TimestampNTZType()),
       T.StructField("insert_user", T.StringType()),
       T.StructField("update_dt", T.TimestampNTZType()),
       T.StructField("update_user", T.StringType())])


def model_table(spark: SparkSession, root: str) -> KeyedTable:
    """The comment model under ``root``, bucketed by comment id."""
    return KeyedTable(spark, root, MODEL_SCHEMA, ["id"])


def apply_loads_to_model(model: KeyedTable, staged: DataFrame) -> None:
    """Upsert typed staged rows: per id the rows of its latest load.

    Only the buckets of the staged ids are rewritten, in a new folder, which the
    model's manifest then points to; applying a load again changes no row.
    """
    model.merge(staged, lambda current, new: dedup.upsert_latest(current, new, "id"))


def enriched_to_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed loads typed, stamped and upserted by id into the model table."""
    model = model_table(spark, f"{work_dir(spark, 'enriched_to_model')}/model")
    apply_loads_to_model(model, model_rows(landed_with_load(spark, tables_dir), RunContext(job_name="enriched_to_model")))
    return model.rows()


# --- warehouse loads ------------------------------------------------------

def mapping_for(spark: SparkSession, tables_dir: str, source_table: str) -> list[dict]:
    """Active mapping rows (``is_active`` exactly ``'Y'``) of one source table."""
    m = read_table(spark, tables_dir, "column_mapping")
    rows = (m.where((F.col("source_table") == source_table) & (F.col("is_active") == "Y"))
            .orderBy("column_sequence").collect())
    return [r.asDict() for r in rows]


def mapped_warehouse_load(spark: SparkSession, tables_dir: str,
                          source_table: str = "comments", table: str | None = None,
                          pre_sql: str | None = None, truncate: bool = False) -> DataFrame:
    """Landed comments loaded into the model the column mapping describes.

    Creates the target if absent, runs ``pre_sql``, optionally truncates, then
    inserts.  When the source columns drifted, the target keeps its rows and
    gains the new columns; columns that the source lacks are filled with NULL.
    """
    out = work_dir(spark, "mapped_warehouse_load")
    table = table or f"mapped_model_{out.rsplit('/', 1)[-1][:12]}"
    landed = read_table(spark, tables_dir, "landed_comments")
    staged = typed.mapping_projection(landed, mapping_for(spark, tables_dir, source_table))
    if pre_sql:
        spark.sql(pre_sql)
    if not spark.catalog.tableExists(table):
        lake.write_versioned_table(spark, staged, table, f"{out}/target")
        return spark.table(table)
    staged = lake.fit_to_table(staged, table)
    if truncate:
        lake.write_versioned_table(spark, staged, table, f"{out}/target")
    else:
        staged.write.insertInto(table)
        spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table)


PROFILED_COLUMNS = COMMENT_COLUMNS + ["load_id"]


def profiled_warehouse_load(spark: SparkSession, tables_dir: str, with_load_id: bool = True,
                            table: str | None = None) -> DataFrame:
    """Measured widths and declared types of every landed column.

    A catalog table is created with the declared types, which later inserts have to
    keep to, and every landed row is loaded into it.
    """
    landed = landed_with_load(spark, tables_dir)
    cols = PROFILED_COLUMNS if with_load_id else COMMENT_COLUMNS
    out = work_dir(spark, "profiled_warehouse_load")
    typed.width_profile(landed, cols).write.parquet(f"{out}/profile")
    profile = spark.read.parquet(f"{out}/profile")
    declared = {r.column_name: r.declared_type.replace("varchar(max)", "string") for r in profile.collect()}
    table = table or f"profiled_comments_{out.rsplit('/', 1)[-1][:12]}"
    spark.sql(f"CREATE TABLE {table} ({', '.join(f'`{c}` {declared[c]}' for c in cols)}) "
              f"USING parquet LOCATION '{out}/target'")
    landed.select(*cols).write.insertInto(table)
    return profile


def select_loads(loads: DataFrame, mode: str = "pending", given: str | None = None,
                 last_success: str = "20240630235959") -> DataFrame:
    """Filter a per-load frame: one given load, every pending load, or the latest."""
    if mode == "given":
        return loads.where(F.col("load_id") == given)
    pending = loads.where(F.col("load_id") > last_success)
    if mode == "pending":
        return pending
    if mode == "latest":
        latest = pending.agg(F.max("load_id").alias("load_id"))
        return pending.join(F.broadcast(latest), "load_id", "left_semi")
    raise ValueError(f"unknown load selection mode {mode!r}")


def select_pending_loads(spark: SparkSession, tables_dir: str, mode: str = "pending",
                         given: str | None = None,
                         last_success: str = "20240630235959") -> DataFrame:
    """Loads a warehouse load should read, with their rows and files."""
    landed = landed_with_load(spark, tables_dir)
    chosen = select_loads(landed, mode, given, last_success)
    return chosen.groupBy("load_id").agg(F.count(F.lit(1)).alias("row_count"),
                                         F.countDistinct("file_path").alias("files"))


def load_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: rows, distinct ids, files and the update-time range."""
    landed = landed_with_load(spark, tables_dir)
    upd = F.coalesce(parse_datetime("updated_at"),
                     F.when(F.col("updated_at").rlike(
                         r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                         parse_datetime("updated_at", "yyyy/MM/dd HH:mm:ss")))
    return (landed.groupBy("load_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("id").alias("distinct_ids"),
                 F.countDistinct("file_path").alias("files"),
                 F.min(upd).alias("first_update"), F.max(upd).alias("last_update")))


def offset_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest numeric id per load and over all loads up to it.

    The per-load maxima are few (one row per load), so the running maximum is
    a window over that small aggregate, not over the rows.
    """
    from pyspark.sql import Window

    landed = landed_with_load(spark, tables_dir)
    per_load = landed.groupBy("load_id").agg(F.max(F.col("id").try_cast("bigint")).alias("max_offset"))
    w = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_load.withColumn("running_max_offset", F.max("max_offset").over(w))


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load and rule: rows, failures and rows the enriched job quarantines."""
    landed = landed_with_load(spark, tables_dir)
    return quality.rule_counts(landed, reported_rules(), [r.name for r in enriched_rules()])


# --- model checks, refresh and export -------------------------------------

def export_rules() -> list[quality.Rule]:
    """Target field rules a CRM export enforces on model rows."""
    return [
        quality.not_null("id_required", "id"),
        quality.Rule("comment_length",
                     F.col("comment").isNull() | (F.char_length("comment") <= 32000)),
        quality.not_null("created_at_required", "created_at"),
        quality.Rule("status_set", F.col("status").isNull() | F.col("status").isin(0, 1, 2)),
    ]


def model_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model contents after applying every landed load (no write)."""
    staged = model_rows(landed_with_load(spark, tables_dir), RunContext(job_name="enriched_to_model"))
    return dedup.rows_of_latest_load(staged, "id")


def export_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows an export would reject, with every failed rule."""
    checked = quality.with_failures(model_state(spark, tables_dir), export_rules(), "reasons")
    return checked.where(F.size("reasons") > 0).select("id", "load_id", "reasons")


def full_refresh(spark: SparkSession, source: DataFrame, tables: str | Sequence[str],
                 root: str) -> None:
    """Replace each target table's contents with ``source`` picked by column name."""
    names = [tables] if isinstance(tables, str) else list(tables)
    for name in names:
        cols = spark.table(name).columns
        lake.write_versioned_table(spark, lake.insert_by_name(source, cols), name,
                                   f"{root}/{name}")


def latest_load_model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the single largest landed load."""
    landed = landed_with_load(spark, tables_dir)
    latest = landed.agg(F.max("load_id").alias("load_id"))
    rows = landed.join(F.broadcast(latest), "load_id", "left_semi")
    return model_rows(rows, RunContext(job_name="enriched_to_model"))


def load_row_compare(spark: SparkSession, tables_dir: str,
                     cutoff: str = "20240630235959") -> DataFrame:
    """Ids added, removed or changed between the state at ``cutoff`` and now.

    Each state is the row of an id's latest load (up to the cutoff, or
    overall), picked in one aggregation per id; the states are then compared
    key by key.
    """
    landed = landed_with_load(spark, tables_dir)
    cols = COMMENT_COLUMNS[1:]

    def state(df: DataFrame) -> DataFrame:
        return dedup.latest_per_key(df.select("id", "load_id", *cols), ["id"], ["load_id"])

    return compare.compare_states(state(landed.where(F.col("load_id") <= cutoff)),
                                  state(landed), "id", cols)


LOAD_AUDIT_COUNTS_SQL = """
WITH l AS (SELECT *, regexp_extract(file_path, '(?:/|load_id=)([0-9]{14})/', 1) AS load_id
           FROM landed_comments)
SELECT load_id, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT file_path) AS files,
       min(coalesce(try_strptime(updated_at, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(updated_at, '%Y/%m/%d %H:%M:%S'))) AS first_update,
       max(coalesce(try_strptime(updated_at, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(updated_at, '%Y/%m/%d %H:%M:%S'))) AS last_update
FROM l GROUP BY load_id
"""

OFFSET_HIGH_WATER_MARK_SQL = """
WITH l AS (SELECT regexp_extract(file_path, '(?:/|load_id=)([0-9]{14})/', 1) AS load_id,
                  CAST(id AS BIGINT) AS o FROM landed_comments),
p AS (SELECT load_id, max(o) AS max_offset FROM l GROUP BY 1)
SELECT load_id, max_offset,
       max(max_offset) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS running_max_offset
FROM p
"""

SELECT_PENDING_LOADS_SQL = """
WITH l AS (SELECT *, regexp_extract(file_path, '(?:/|load_id=)([0-9]{14})/', 1) AS load_id
           FROM landed_comments)
SELECT load_id, count(*) AS row_count, count(DISTINCT file_path) AS files
FROM l WHERE load_id > '20240630235959' GROUP BY load_id
"""

QUALITY_RULE_REPORT_SQL = """
WITH l AS (
  SELECT regexp_extract(file_path, '(?:/|load_id=)([0-9]{14})/', 1) AS load_id,
    coalesce(regexp_full_match(id, '[0-9]+'), false) AS r1,
    coalesce(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
             AND regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'),
             false) AS r2,
    coalesce(trim(status) IN ('0', '1', '2'), false) AS r3,
    coalesce(try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
             AND regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'),
             false) AS r4
  FROM landed_comments),
g AS (SELECT load_id, count(*) AS row_count,
        count(*) FILTER (WHERE NOT r1) AS f1, count(*) FILTER (WHERE NOT r2) AS f2,
        count(*) FILTER (WHERE NOT r3) AS f3, count(*) FILTER (WHERE NOT r4) AS f4,
        count(*) FILTER (WHERE NOT (r1 AND r2 AND r3)) AS quarantined
      FROM l GROUP BY load_id)
SELECT load_id, 'id_digits' AS rule, row_count, f1 AS failed, quarantined FROM g
UNION ALL SELECT load_id, 'created_at_format', row_count, f2, quarantined FROM g
UNION ALL SELECT load_id, 'status_set', row_count, f3, quarantined FROM g
UNION ALL SELECT load_id, 'updated_at_format', row_count, f4, quarantined FROM g
"""

PROFILED_WAREHOUSE_LOAD_SQL = """
WITH l AS (SELECT *, regexp_extract(file_path, '(?:/|load_id=)([0-9]{14})/', 1) AS load_id
           FROM landed_comments),
u AS (UNPIVOT (SELECT length(id) AS id, length(content_id) AS content_id, length(type) AS type,
                      length(user_id) AS user_id, length(openid) AS openid,
                      length(comment) AS comment, length(zan) AS zan, length(status) AS status,
                      length(approver_id) AS approver_id, length(approver_time) AS approver_time,
                      length(created_at) AS created_at, length(updated_at) AS updated_at,
                      length(unionid) AS unionid, length(load_id) AS load_id FROM l)
      ON COLUMNS(*) INTO NAME column_name VALUE len),
c AS (SELECT unnest(['id', 'content_id', 'type', 'user_id', 'openid', 'comment', 'zan',
                     'status', 'approver_id', 'approver_time', 'created_at', 'updated_at',
                     'unionid', 'load_id']) AS column_name),
m AS (SELECT c.column_name, CAST(max(u.len) AS INT) AS max_length
      FROM c LEFT JOIN u USING (column_name) GROUP BY 1)
SELECT column_name, max_length,
       CASE WHEN (CASE WHEN max_length IS NULL THEN 256 WHEN max_length < 64 THEN 128
                       ELSE max_length END) <= 21844
            THEN 'varchar(' || 3 * (CASE WHEN max_length IS NULL THEN 256
                                         WHEN max_length < 64 THEN 128
                                         ELSE max_length END) || ')'
            ELSE 'varchar(max)' END AS declared_type
FROM m
"""

LANDING_TO_RAW_SQL = """
SELECT id, content_id, type, user_id, openid, comment, zan, status, approver_id, approver_time,
       created_at, updated_at, unionid, file_path AS source_file,
       regexp_extract(file_path, '(?:/|load_id=)([0-9]{14})/', 1) AS load_id
FROM landed_comments
"""


def quarantined_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed comment rows the enriched layer quarantines, with the rules each fails."""
    raw = raw_rows(spark, tables_dir)
    checked = quality.with_failures(raw, enriched_rules())
    return checked.where(F.size("failed_rules") > 0)
