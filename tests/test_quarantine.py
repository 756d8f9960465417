"""Quarantined rows that only need repair go back.  Made-up rows beside the tables'."""

from __future__ import annotations

from quayline.context import RunContext
from quayline.plans import comment_lake, quarantine
from tests.oracle import assert_same_rows, duck


def test_matches_sql(spark, data_root):
    for folder in ("sf0.001", "odd"):
        assert_same_rows(quarantine.quarantine_reprocess(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"),
                         quarantine.QUARANTINE_REPROCESS_SQL)


def test_repaired_rows_move_once(spark, scratch):
    def row(comment_id, status, created_at, load="20240101000000"):
        values = dict(id=comment_id, status=status, created_at=created_at, source_file="f", load_id=load)
        return tuple(values.get(c) for c in comment_lake.RAW_SCHEMA.fieldNames())

    day = "2024-01-01 00:00:00"
    raw = spark.createDataFrame([
        row("1", "1", day), row(" 2.0 ", "1", day), row(" 2.0 ", "1", day), row("3", "2.00", "2024/01/01 00:00:00"),
        row("None", "1", day), row("4", "3.0", "2024/13/01 00:00:00"), row("5.", " 0 ", None),
        row("6 ", "1", day, "20240102000000")], comment_lake.RAW_SCHEMA)
    paths, ctx = (f"{scratch}/enriched", f"{scratch}/quarantine"), RunContext(job_name="test")
    comment_lake.run_raw_to_enriched(spark, raw, *paths, f"{scratch}/audit", ["id"], ctx)

    def again():
        quarantine.reprocess(spark, *paths, quarantine.comment_repairs(), comment_lake.enriched_rules(), ["id"], ctx)
        enriched, held = (spark.read.parquet(path).collect() for path in paths)
        assert len({r.sys_record_id for r in enriched}) == len(enriched)
        return (sorted((r.id, r.status, r.sys_record_id if r.id != "1" else "") for r in enriched),
                sorted((r.id, tuple(r.failed_rules)) for r in held))

    enriched, held = again()
    assert [r[:2] for r in enriched] == [("1", "1"), ("2", "1"), ("2", "1"), ("3", "2"), ("6", "1")]
    assert held == [("4", ("created_at_format", "status_set")), ("5.", ("id_digits", "created_at_format")),
                    ("None", ("id_digits",))]
    assert again() == (enriched, held)
