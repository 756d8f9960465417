"""Reconciliation jobs against their SQL statements, plus hand-built edge cases."""

from __future__ import annotations

import decimal

import pytest
from quayline.plans import reconciliation as job
from tests.oracle import assert_same_rows, duck

CASES = [
    (job.recon_mismatches, job.RECON_MISMATCHES_SQL, False),
    (job.recon_classified, job.RECON_CLASSIFIED_SQL, False),
    (job.recon_monthly_summary, job.RECON_MONTHLY_SUMMARY_SQL, False),
    (job.recon_one_sided_keys, job.RECON_ONE_SIDED_KEYS_SQL, False),
    (job.recon_top_clients, job.RECON_TOP_CLIENTS_SQL, False),
    (job.flow_publication_gap, job.FLOW_PUBLICATION_GAP_SQL, False),
    (job.duplicate_publication_audit, job.DUPLICATE_PUBLICATION_AUDIT_SQL, False),
    (job.reporting_period_slice, job.REPORTING_PERIOD_SLICE_SQL, False),
    (job.client_skew_profile, job.CLIENT_SKEW_PROFILE_SQL, False),
    (job.late_flow_report, job.LATE_FLOW_REPORT_SQL, False),
    (job.recon_recurring_mismatches, job.RECON_RECURRING_MISMATCHES_SQL, False),
    (job.recon_label_shares, job.RECON_LABEL_SHARES_SQL, False),
    (job.client_sales_to_date, job.CLIENT_SALES_TO_DATE_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, fn, sql, ordered, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(fn(spark, tables), duck(tables), sql, ordered)


def test_report_order(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = job.recon_report(spark, tables).collect()
    keys = [(r.client_code, r.territory_code) for r in rows]
    assert all(r.type == "no_source_rows" for r in rows)
    for (c1, t1), (c2, t2) in zip(keys, keys[1:]):
        assert c1 < c2 or (c1 == c2 and (t1 is None or t2 is None or t1 >= t2))
    assert_same_rows(job.recon_report(spark, tables), duck(tables), job.RECON_REPORT_SQL)


D = decimal.Decimal


def _facts(spark, new_rows, old_rows):
    new = spark.createDataFrame(new_rows, "year_month int, year int, market_code int, "
                                "brand_code int, product_code int, final_client_code bigint, "
                                "client_code bigint, territory_type_name string, "
                                "territory_code string, sales_qty decimal(18,4), "
                                "all_sales_qty decimal(18,4)")
    old = spark.createDataFrame(old_rows, "year_month int, market_code int, product_code int, "
                                "client_code bigint, territory_type_name string, "
                                "territory_code string, sales_qty decimal(18,4)")
    return new, old


def test_top_clients_plan_limits_before_shuffle(spark, data_root):
    plan = job.recon_top_clients(spark, f"{data_root}/sf0.001")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_approx_within_tolerance(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r.year_month: r for r in job.approx_distinct_clients_by_month(spark, tables).collect()}
    exact = duck(tables).execute(
        "SELECT year_month, count(DISTINCT client_code), "
        "count(DISTINCT (client_code, product_code)) FROM new_sales GROUP BY 1").fetchall()
    for ym, c, p in exact:
        assert abs(got[ym].approx_clients - c) <= 0.05 * c
        assert abs(got[ym].approx_pairs - p) <= 0.05 * p


def test_quantiles_rank_bound(spark, data_root):
    tables = f"{data_root}/sf0.01"
    con = duck(tables)
    for r in job.approx_qty_quantiles_by_market(spark, tables).collect():
        vals = sorted(float(v) for (v,) in con.execute(
            "SELECT sales_qty FROM new_sales WHERE sales_qty IS NOT NULL AND market_code = ?",
            [r.market_code]).fetchall())
        n = len(vals)
        assert r.n == n
        for p, q in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(v < q for v in vals)
            hi = sum(v <= q for v in vals)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
