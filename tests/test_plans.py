"""Physical-plan checks: expressions stay in the JVM and filters reach the scans."""

from __future__ import annotations

import pytest

from quayline.plans import comment_lake, crm, reconciliation


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.mark.parametrize("job", [
    crm.normalize_contacts, crm.normalize_organizations, crm.normalize_meetings,
    crm.normalize_chat_visits, crm.normalize_phone_visits, crm.normalize_call_records,
    crm.custom_fields_long, reconciliation.recon_classified, comment_lake.quality_rule_report,
    comment_lake.load_row_compare, comment_lake.export_validation_report,
], ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_month_filters_pushed(spark, small_dir):
    plan = _plan(reconciliation.recon_mismatches(spark, small_dir))
    assert "PushedFilters: [IsNotNull(year_month), EqualTo(year_month,202401)" in plan
    plan = _plan(reconciliation.reporting_period_slice(spark, small_dir))
    assert "In(year_month" in plan


def test_rolling_window_pushed(spark, small_dir):
    plan = _plan(crm.rolling_window_calls(spark, small_dir))
    assert "GreaterThanOrEqual(beginAt,2024-06-12 00:00:00)" in plan
    assert "LessThan(beginAt,2024-06-18 00:00:00)" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(reconciliation.late_flow_report(spark, small_dir))
    assert "client_code" not in plan.split("ReadSchema:")[1].split("\n")[0]
