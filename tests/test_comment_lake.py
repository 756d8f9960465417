"""Comment-lake jobs: SQL comparisons, brute-force checks and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayline.context import RunContext
from quayline.operators import dedup, quality, typed
from quayline.plans import comment_lake as job
from tests.oracle import assert_same_rows, duck, rows_of_spark

CASES = [
    (job.load_audit_counts, job.LOAD_AUDIT_COUNTS_SQL),
    (job.offset_high_water_mark, job.OFFSET_HIGH_WATER_MARK_SQL),
    (job.select_pending_loads, job.SELECT_PENDING_LOADS_SQL),
    (job.quality_rule_report, job.QUALITY_RULE_REPORT_SQL),
    (job.profiled_warehouse_load, job.PROFILED_WAREHOUSE_LOAD_SQL),
    (job.landing_to_raw, job.LANDING_TO_RAW_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, fn, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(fn(spark, tables), duck(tables), sql)


def _landed_pandas(tables):
    df = duck(tables).execute("SELECT * FROM landed_comments").df()
    df["load_id"] = df.file_path.str.extract(r"(?:/|load_id=)([0-9]{14})/")[0]
    return df


def test_model_is_latest_load_per_id(spark, data_root):
    tables = f"{data_root}/odd"
    got = job.enriched_to_model(spark, tables)
    pdf = _landed_pandas(tables)
    latest = pdf.groupby("id").load_id.transform("max")
    want = pdf[pdf.load_id == latest]
    assert got.count() == len(want)
    assert sorted(r.load_id for r in got.select("load_id").collect()) == sorted(want.load_id)
    row = got.where(F.col("zan").isNotNull()).first()
    assert row.insert_user == "enriched_to_model"
    assert str(row.insert_dt) == "2025-01-01 00:00:00"


def test_enriched_partitions_input(spark, data_root):
    """Valid plus quarantined rows equal the raw input."""
    tables = f"{data_root}/odd"
    raw = job.raw_rows(spark, tables)
    valid, bad = quality.split(raw, job.enriched_rules())
    assert valid.count() + bad.count() == raw.count()
    out = job.raw_to_enriched(spark, tables)
    assert out.count() == valid.count()
    r = out.first()
    assert len(r.sys_record_id) == 36 and r.sys_data_source == "mysql_CN"
    assert out.select("sys_record_id").distinct().count() == out.count()


def test_typed_casts(spark):
    df = spark.createDataFrame([("3.0", "true"), ("2.7", "TRUE"), (None, None), ("x", "false")],
                               "n string, b string")
    out = typed.typed_projection(df, [typed.TypedColumn("n", "int"),
                                      typed.TypedColumn("b", "boolean")]).collect()
    assert [tuple(r) for r in out] == [(3, True), (2, False), (None, False), (None, False)]


def test_width_profile_edges(spark):
    rows = [(None, "", "x" * 63, "x" * 64, "x" * 21844, "x" * 21845)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    got = {r.column_name: r.declared_type for r in typed.width_profile(df, df.columns).collect()}
    assert got == {"a": "varchar(768)", "b": "varchar(384)", "c": "varchar(384)",
                   "d": "varchar(192)", "e": "varchar(65532)", "f": "varchar(max)"}


def test_upsert_keeps_null_ids_and_staged_repeats(spark):
    target = spark.createDataFrame([(1, "t"), (2, "t"), (None, "t")], "id int, v string")
    staged = spark.createDataFrame([(2, "s"), (2, "s"), (3, "s")], "id int, v string")
    got = sorted(rows_of_spark(dedup.upsert(target, staged, ["id"])),
                 key=lambda r: (r[0] is None, r[0] or 0))
    assert got == [(1, "t"), (2, "s"), (2, "s"), (3, "s"), (None, "t")]


def test_upsert_latest_is_idempotent(spark):
    target = spark.createDataFrame([("1", "20240102", "new")], "id string, load_id string, v string")
    old = spark.createDataFrame([("1", "20240101", "old")], "id string, load_id string, v string")
    assert rows_of_spark(dedup.upsert_latest(target, old, "id")) == [("1", "20240102", "new")]
    again = dedup.upsert_latest(target, target, "id")
    assert rows_of_spark(again) == [("1", "20240102", "new")]


def test_empty_load_gate(spark, scratch):
    empty = spark.createDataFrame([], "id string, file_path string")
    ctx = RunContext(job_name="t")
    with pytest.raises(job.EmptyLoadError):
        job.run_landing_to_raw(spark, empty, f"{scratch}/raw", f"{scratch}/audit", ["id"], ["id"],
                               ctx)
    assert job.run_landing_to_raw(spark, empty, f"{scratch}/raw", f"{scratch}/audit", ["id"],
                                  ["id"], ctx, soft_fail=True) == "skipped"
    assert spark.read.parquet(f"{scratch}/audit").first().status == "skipped"


def test_rerun_replaces_only_own_loads(spark, data_root, scratch):
    landed = spark.read.parquet(f"{data_root}/sf0.001/landed_comments.parquet")
    ctx = RunContext(job_name="t")
    cols = job.COMMENT_COLUMNS
    job.run_landing_to_raw(spark, landed, f"{scratch}/raw", f"{scratch}/a", cols, cols, ctx)
    first = spark.read.parquet(f"{scratch}/raw").count()
    one = landed.where(F.col("file_path").contains(landed.first().file_path))
    job.run_landing_to_raw(spark, one, f"{scratch}/raw", f"{scratch}/a", cols, cols, ctx)
    assert spark.read.parquet(f"{scratch}/raw").count() == first


def test_load_row_compare_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.01"
    pdf = _landed_pandas(tables)
    cols = job.COMMENT_COLUMNS[1:]

    def state(df):
        best = df[df.load_id == df.groupby("id").load_id.transform("max")]
        return {r.id: tuple(None if (v is None or v == "" or (isinstance(v, float)))
                            else v for v in (getattr(r, c) for c in cols))
                for r in best.itertuples()}

    a = state(pdf[pdf.load_id <= "20240630235959"])
    b = state(pdf)
    want = {}
    for i in set(a) | set(b):
        if i not in b:
            want[i] = ("only_a", ())
        elif i not in a:
            want[i] = ("only_b", ())
        elif a[i] != b[i]:
            want[i] = ("changed", tuple(c for c, x, y in zip(cols, a[i], b[i]) if x != y))
    got = {r.id: (r.status, tuple(r.changed_columns))
           for r in job.load_row_compare(spark, tables).collect()}
    assert got == want


def test_export_validation_reasons(spark, data_root):
    tables = f"{data_root}/odd"
    model = job.model_state(spark, tables)
    got = job.export_validation_report(spark, tables).collect()
    for r in got:
        assert r.reasons and set(r.reasons) <= {"id_required", "comment_length",
                                                "created_at_required", "status_set"}
    n_bad = model.where(F.col("created_at").isNull() | F.col("id").isNull()
                        | ~F.col("status").isin(0, 1, 2)
                        | (F.char_length("comment") > 32000)).count()
    assert len(got) == n_bad


def test_quarantined_rows_carry_reasons(spark, data_root):
    tables = f"{data_root}/odd"
    q = job.quarantined_comments(spark, tables)
    raw = job.raw_rows(spark, tables)
    valid, _ = quality.split(raw, job.enriched_rules())
    assert q.count() + valid.count() == raw.count()
    assert q.where(F.size("failed_rules") == 0).count() == 0


def test_mapped_load_columns_and_casts(spark, data_root):
    for folder in ("sf0.001", "odd"):
        got = job.mapped_warehouse_load(spark, f"{data_root}/{folder}")
        assert got.columns == ["id", "content_id", "type", "user_id", "openid", "comment",
                               "like_count", "status", "approver_time", "created_at",
                               "updated_at", "unionid", "source_system", "comment_length"]
        assert got.count() == duck(f"{data_root}/{folder}").execute(
            "SELECT count(*) FROM landed_comments").fetchone()[0]
    row = got.where(F.col("comment").isNotNull() & F.col("comment_length").isNotNull()).first()
    if row is not None:
        assert row.comment_length == len(row.comment)


def test_mapped_load_appends_then_truncates(spark, data_root):
    tables = f"{data_root}/sf0.001"
    first = job.mapped_warehouse_load(spark, tables, table="mapped_model_append_check").count()
    second = job.mapped_warehouse_load(spark, tables, table="mapped_model_append_check").count()
    assert second == 2 * first
    again = job.mapped_warehouse_load(spark, tables, table="mapped_model_append_check",
                                      truncate=True).count()
    assert again == first
