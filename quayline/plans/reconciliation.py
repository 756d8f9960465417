"""Reconciliation jobs over the two sales publications.

Each job reads the named tables from ``tables_dir`` and returns a DataFrame;
parameters default to the reporting month and year the team reviews.  The
SQL constants state the same results in plain SQL over views named like the
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.operators import reconcile as rc
from quayline.sources.tables import read_table


def _sales(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "new_sales"),
            read_table(spark, tables_dir, "legacy_sales"))


def recon_mismatches(spark: SparkSession, tables_dir: str, month: int = 202401) -> DataFrame:
    """New and legacy rows of ``month`` paired on six keys, differing by > 0.01."""
    new, old = _sales(spark, tables_dir)
    return rc.mismatches(new, old, [month])


def _classified(spark: SparkSession, tables_dir: str, months: list[int]) -> DataFrame:
    new, old = _sales(spark, tables_dir)
    return rc.classified(new, old, read_table(spark, tables_dir, "transfers"),
                         read_table(spark, tables_dir, "market_flows"), months)


def recon_classified(spark: SparkSession, tables_dir: str, month: int = 202401) -> DataFrame:
    """Each mismatch of ``month`` with the first rule that explains it."""
    return _classified(spark, tables_dir, [month])


def recon_report(spark: SparkSession, tables_dir: str, month: int = 202401,
                 label: str = rc.LABEL_NO_SOURCE_ROWS) -> DataFrame:
    """Classified mismatches of one label, client ascending, territory descending."""
    return rc.report(_classified(spark, tables_dir, [month]), label)


def recon_monthly_summary(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Mismatch count, total difference and clients per month and label of ``year``."""
    return rc.monthly_summary(_classified(spark, tables_dir, rc.months_of_year(year)))


def recon_recurring_mismatches(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Clients and products in mismatch in consecutive months of ``year``: the
    systematic faults to repair first."""
    return rc.recurring_mismatches(_classified(spark, tables_dir, rc.months_of_year(year)))


def recon_one_sided_keys(spark: SparkSession, tables_dir: str, month: int = 202401) -> DataFrame:
    """Business keys of ``month`` found in only one publication."""
    new, old = _sales(spark, tables_dir)
    return rc.one_sided_keys(new, old, [month])


def recon_top_clients(spark: SparkSession, tables_dir: str, year: int = 2024,
                      k: int = 20) -> DataFrame:
    """Per month of ``year``, the ``k`` clients with the largest total mismatch."""
    new, old = _sales(spark, tables_dir)
    return rc.top_clients(rc.mismatches(new, old, rc.months_of_year(year)), k)


def client_sales_to_date(spark: SparkSession, tables_dir: str, month: int = 202408) -> DataFrame:
    """Each client's sales per product for the month, quarter and year to date,
    next to the same months of the year before."""
    return rc.sales_to_date(read_table(spark, tables_dir, "new_sales"), month)


def flow_publication_gap(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Keys whose flow total and published all-in quantity differ by >= 0.1."""
    return rc.publication_gap(read_table(spark, tables_dir, "new_sales"),
                              read_table(spark, tables_dir, "market_flows"), year)


def duplicate_publication_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republished rows and repeated business keys per month, for both systems."""
    new, old = _sales(spark, tables_dir)
    return (rc.duplicate_audit(new, "new", rc.BUSINESS_KEYS)
            .unionByName(rc.duplicate_audit(old, "legacy", rc.BUSINESS_KEYS)))


def reporting_period_slice(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-15",
                           month: int = 9) -> DataFrame:
    """New-system rows of one month of the anchor year and the two prior Decembers."""
    months = rc.reporting_months(as_of, month)
    return read_table(spark, tables_dir, "new_sales").where(F.col("year_month").isin(months))


def client_skew_profile(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The clients carrying the largest shares of rows in each publication."""
    new, old = _sales(spark, tables_dir)
    return rc.client_skew(new, "new", k).unionByName(rc.client_skew(old, "legacy", k))


def approx_distinct_clients_by_month(spark: SparkSession, tables_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct clients and client-product pairs per month.

    ``approx_count_distinct`` merges fixed-size sketches, so the shuffle carries
    one sketch per month and partition whatever the number of clients.
    """
    new = read_table(spark, tables_dir, "new_sales")
    pair = F.xxhash64("client_code", "product_code")
    return (new.groupBy("year_month")
            .agg(F.approx_count_distinct("client_code", rsd).cast("double").alias("approx_clients"),
                 F.approx_count_distinct(pair, rsd).cast("double").alias("approx_pairs")))


def approx_qty_quantiles_by_market(spark: SparkSession, tables_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of sales quantity per market, by quantile sketch."""
    new = read_table(spark, tables_dir, "new_sales").where(F.col("sales_qty").isNotNull())
    q = F.percentile_approx(F.col("sales_qty").cast("double"), [0.5, 0.9], accuracy)
    return (new.groupBy("market_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("market_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def late_flow_report(spark: SparkSession, tables_dir: str, late_days: int = 30) -> DataFrame:
    """Lines, late lines, late quantity and the longest delay per month.

    Copies share a ``flow_id``; they are collapsed by one shuffle on that id
    (ids are near-unique, so the shuffle is even) before the monthly totals.
    """
    flows = read_table(spark, tables_dir, "market_flows").dropDuplicates(["flow_id"])
    start = F.to_timestamp_ntz(F.col("flow_date").cast("string"))
    delay_s = F.timestamp_diff("SECOND", start, F.col("loaded_at"))
    late = delay_s > late_days * 86400
    return (flows.groupBy("year_month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(late, F.lit(1))).alias("late_lines"),
                 F.coalesce(F.sum(F.when(late, F.col("quantity"))),
                            F.lit(0).cast("decimal(28,4)")).alias("late_quantity"),
                 F.max((delay_s / 86400).cast("long")).cast("int").alias("max_delay_days")))


def recon_label_shares(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Share of each month's mismatch pairs and difference that each label explains.

    Built on the monthly summary (a few rows per month), so the per-month
    totals are a window over that small aggregate.
    """
    from pyspark.sql import Window

    summary = recon_monthly_summary(spark, tables_dir, year)
    month = Window.partitionBy("year_month")
    return summary.select(
        "year_month", "type", "mismatch_rows", "total_qty_diff",
        (F.col("mismatch_rows") / F.sum("mismatch_rows").over(month)).alias("row_share"),
        (F.col("total_qty_diff") / F.sum("total_qty_diff").over(month))
        .cast("double").alias("qty_share"))


RECON_MISMATCHES_SQL = """
SELECT n.*, l.sales_qty AS legacy_sales_qty, abs(n.sales_qty - l.sales_qty) AS qty_diff
FROM new_sales n
JOIN legacy_sales l
  ON n.year_month = l.year_month AND n.market_code = l.market_code
 AND n.product_code = l.product_code AND n.client_code = l.client_code
 AND n.territory_type_name = l.territory_type_name AND n.territory_code = l.territory_code
WHERE n.year_month = 202401 AND abs(n.sales_qty - l.sales_qty) > 0.01
"""

_CLASSIFIED_BODY = """
WITH m AS (
  SELECT n.*, l.sales_qty AS legacy_sales_qty, abs(n.sales_qty - l.sales_qty) AS qty_diff
  FROM new_sales n
  JOIN legacy_sales l
    ON n.year_month = l.year_month AND n.market_code = l.market_code
   AND n.product_code = l.product_code AND n.client_code = l.client_code
   AND n.territory_type_name = l.territory_type_name AND n.territory_code = l.territory_code
  WHERE {month_filter} AND abs(n.sales_qty - l.sales_qty) > 0.01
),
t AS (SELECT DISTINCT year, year_month, client_code, product_code FROM transfers
      WHERE system = 'new' AND market_code <> 5),
f AS (SELECT year, year_month, client_code, product_code, sum(quantity) AS qty
      FROM market_flows GROUP BY ALL),
s AS (SELECT DISTINCT year, year_month, client_code, product_code FROM transfers
      WHERE system = 'new' AND territory_type_name <> 'KA' AND is_supplement = 'true'),
lt AS (SELECT year, year_month, client_code, product_code, sum(sales_qty) AS qty FROM transfers
       WHERE system = 'legacy' AND territory_type_name <> 'KA' AND is_supplement = 'false'
       GROUP BY ALL),
c AS (
  SELECT m.*,
    CASE
      WHEN m.qty_diff < 1 THEN 'acceptable'
      WHEN m.sales_qty = 0 AND m.legacy_sales_qty <> 0 AND t.client_code IS NULL
           AND f.client_code IS NULL THEN 'no_source_rows'
      WHEN m.sales_qty <> 0 AND m.legacy_sales_qty = 0 AND s.client_code IS NOT NULL
           THEN 'supplement'
      WHEN m.sales_qty <> 0 AND m.legacy_sales_qty = 0 AND t.client_code IS NULL
           AND abs(m.all_sales_qty - f.qty) < 0.1 THEN 'flow_only'
      WHEN m.sales_qty <> 0 AND m.legacy_sales_qty = 0
           AND abs(m.all_sales_qty - lt.qty) < 0.1 THEN 'legacy_missed_transfer'
      WHEN m.sales_qty = 0 AND m.legacy_sales_qty <> 0
           AND abs(m.all_sales_qty - lt.qty) < 0.1 THEN 'legacy_ignored_transfer'
    END AS type
  FROM m
  LEFT JOIN t ON t.year = m.year_month // 100 AND t.year_month = m.year_month
             AND t.client_code = m.client_code AND t.product_code = m.product_code
  LEFT JOIN f ON f.year = m.year_month // 100 AND f.year_month = m.year_month
             AND f.client_code = m.client_code AND f.product_code = m.product_code
  LEFT JOIN s ON s.year = m.year_month // 100 AND s.year_month = m.year_month
             AND s.client_code = m.client_code AND s.product_code = m.product_code
  LEFT JOIN lt ON lt.year = m.year_month // 100 AND lt.year_month = m.year_month
              AND lt.client_code = m.client_code AND lt.product_code = m.product_code
)
"""

RECON_CLASSIFIED_SQL = (_CLASSIFIED_BODY.format(month_filter="n.year_month = 202401")
                        + "SELECT * FROM c")

RECON_REPORT_SQL = (_CLASSIFIED_BODY.format(month_filter="n.year_month = 202401")
                    + "SELECT * FROM c WHERE type = 'no_source_rows'"
                    " ORDER BY client_code ASC, territory_code DESC")

RECON_MONTHLY_SUMMARY_SQL = (
    _CLASSIFIED_BODY.format(month_filter="n.year_month BETWEEN 202401 AND 202412")
    + """SELECT year_month, type, count(*) AS mismatch_rows, sum(qty_diff) AS total_qty_diff,
       count(DISTINCT client_code) AS distinct_clients FROM c GROUP BY year_month, type""")

RECON_RECURRING_MISMATCHES_SQL = (
    _CLASSIFIED_BODY.format(month_filter="n.year_month BETWEEN 202401 AND 202412")
    + """, d AS (SELECT client_code, product_code, year_month, count(*) AS n, sum(qty_diff) AS q
       FROM c WHERE type IS DISTINCT FROM 'acceptable' GROUP BY ALL),
p AS (SELECT *, year_month - row_number() OVER (PARTITION BY client_code, product_code ORDER BY year_month) AS run FROM d)
SELECT client_code, product_code, min(year_month) AS first_month, max(year_month) AS last_month,
       count(*) AS months, sum(n) AS mismatch_rows, sum(q) AS total_qty_diff
FROM p GROUP BY client_code, product_code, run HAVING count(*) > 1""")

RECON_ONE_SIDED_KEYS_SQL = """
WITH n AS (SELECT year_month, market_code, product_code, client_code, territory_type_name,
                  territory_code, count(*) AS row_count, sum(sales_qty) AS sales_qty
           FROM new_sales WHERE year_month = 202401 AND market_code IS NOT NULL
             AND product_code IS NOT NULL AND client_code IS NOT NULL
             AND territory_type_name IS NOT NULL AND territory_code IS NOT NULL
           GROUP BY ALL),
     l AS (SELECT year_month, market_code, product_code, client_code, territory_type_name,
                  territory_code, count(*) AS row_count, sum(sales_qty) AS sales_qty
           FROM legacy_sales WHERE year_month = 202401 AND market_code IS NOT NULL
             AND product_code IS NOT NULL AND client_code IS NOT NULL
             AND territory_type_name IS NOT NULL AND territory_code IS NOT NULL
           GROUP BY ALL)
SELECT n.year_month, n.market_code, n.product_code, n.client_code, n.territory_type_name,
       n.territory_code, 'new_only' AS side, n.row_count, n.sales_qty
FROM n ANTI JOIN l USING (year_month, market_code, product_code, client_code,
                          territory_type_name, territory_code)
UNION ALL
SELECT l.year_month, l.market_code, l.product_code, l.client_code, l.territory_type_name,
       l.territory_code, 'legacy_only', l.row_count, l.sales_qty
FROM l ANTI JOIN n USING (year_month, market_code, product_code, client_code,
                          territory_type_name, territory_code)
"""

RECON_TOP_CLIENTS_SQL = """
WITH m AS (
  SELECT n.year_month, n.client_code, abs(n.sales_qty - l.sales_qty) AS qty_diff
  FROM new_sales n
  JOIN legacy_sales l
    ON n.year_month = l.year_month AND n.market_code = l.market_code
   AND n.product_code = l.product_code AND n.client_code = l.client_code
   AND n.territory_type_name = l.territory_type_name AND n.territory_code = l.territory_code
  WHERE n.year_month BETWEEN 202401 AND 202412 AND abs(n.sales_qty - l.sales_qty) > 0.01
), g AS (
  SELECT year_month, client_code, sum(qty_diff) AS total_qty_diff, count(*) AS pairs
  FROM m GROUP BY ALL
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year_month ORDER BY total_qty_diff DESC) AS INT) AS rank
  FROM g) WHERE rank <= 20
"""

FLOW_PUBLICATION_GAP_SQL = """
WITH p AS (SELECT year_month, client_code, product_code, sum(all_sales_qty) AS p
           FROM new_sales WHERE year = 2024 GROUP BY ALL),
     f AS (SELECT year_month, client_code, product_code, sum(quantity) AS f
           FROM market_flows WHERE year = 2024 GROUP BY ALL)
SELECT coalesce(p.year_month, f.year_month) AS year_month,
       coalesce(p.client_code, f.client_code) AS client_code,
       coalesce(p.product_code, f.product_code) AS product_code,
       p.p AS published_qty, f.f AS flow_qty, coalesce(f.f, 0) - coalesce(p.p, 0) AS gap
FROM p FULL OUTER JOIN f
  ON p.year_month = f.year_month AND p.client_code = f.client_code
 AND p.product_code = f.product_code
WHERE p.p IS NULL OR f.f IS NULL OR abs(p.p - f.f) >= 0.1
"""

DUPLICATE_PUBLICATION_AUDIT_SQL = """
WITH n_rows AS (SELECT year_month, count(*) AS row_count FROM new_sales GROUP BY 1),
n_dist AS (SELECT year_month, count(*) AS d FROM (SELECT DISTINCT * FROM new_sales) GROUP BY 1),
n_keys AS (SELECT year_month, sum(c) AS r FROM (
    SELECT year_month, count(*) AS c FROM new_sales
    GROUP BY year_month, market_code, product_code, client_code, territory_type_name,
             territory_code HAVING count(*) > 1) GROUP BY 1),
l_rows AS (SELECT year_month, count(*) AS row_count FROM legacy_sales GROUP BY 1),
l_dist AS (SELECT year_month, count(*) AS d FROM (SELECT DISTINCT * FROM legacy_sales) GROUP BY 1),
l_keys AS (SELECT year_month, sum(c) AS r FROM (
    SELECT year_month, count(*) AS c FROM legacy_sales
    GROUP BY year_month, market_code, product_code, client_code, territory_type_name,
             territory_code HAVING count(*) > 1) GROUP BY 1)
SELECT 'new' AS system, a.year_month, a.row_count, a.row_count - b.d AS exact_repeat_rows,
       coalesce(k.r, 0) AS repeated_key_rows
FROM n_rows a JOIN n_dist b USING (year_month) LEFT JOIN n_keys k USING (year_month)
UNION ALL
SELECT 'legacy', a.year_month, a.row_count, a.row_count - b.d, coalesce(k.r, 0)
FROM l_rows a JOIN l_dist b USING (year_month) LEFT JOIN l_keys k USING (year_month)
"""

REPORTING_PERIOD_SLICE_SQL = """
SELECT * FROM new_sales WHERE year_month IN (202409, 202312, 202212)
"""

CLIENT_SKEW_PROFILE_SQL = """
WITH n AS (SELECT client_code, count(*) AS row_count FROM new_sales GROUP BY 1),
     l AS (SELECT client_code, count(*) AS row_count FROM legacy_sales GROUP BY 1),
     r AS (
  SELECT 'new' AS system, client_code, row_count,
         row_count / (SELECT count(*) FROM new_sales) AS share,
         CAST(rank() OVER (ORDER BY row_count DESC) AS INT) AS rank FROM n
  UNION ALL
  SELECT 'legacy', client_code, row_count,
         row_count / (SELECT count(*) FROM legacy_sales),
         CAST(rank() OVER (ORDER BY row_count DESC) AS INT) FROM l)
SELECT * FROM r WHERE rank <= 20
"""

LATE_FLOW_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (flow_id) * FROM market_flows),
x AS (SELECT *, epoch(loaded_at) - epoch(CAST(flow_date AS TIMESTAMP)) AS delay_s FROM d)
SELECT year_month, count(*) AS lines,
       count(*) FILTER (WHERE delay_s > 30 * 86400) AS late_lines,
       coalesce(sum(quantity) FILTER (WHERE delay_s > 30 * 86400), 0) AS late_quantity,
       CAST(max(trunc(delay_s / 86400)) AS INT) AS max_delay_days
FROM x GROUP BY year_month
"""

RECON_LABEL_SHARES_SQL = (
    _CLASSIFIED_BODY.format(month_filter="n.year_month BETWEEN 202401 AND 202412")
    + """, per_label AS (SELECT year_month, type, count(*) AS mismatch_rows,
                 sum(qty_diff) AS total_qty_diff FROM c GROUP BY year_month, type)
SELECT year_month, type, mismatch_rows, total_qty_diff,
       mismatch_rows / sum(mismatch_rows) OVER (PARTITION BY year_month) AS row_share,
       CAST(total_qty_diff / sum(total_qty_diff) OVER (PARTITION BY year_month) AS DOUBLE)
         AS qty_share
FROM per_label""")

CLIENT_SALES_TO_DATE_SQL = """
WITH periods(period, start) AS (VALUES ('MTD', 202408), ('QTD', 202407), ('YTD', 202401))
SELECT period, client_code, product_code,
       sum(sales_qty) FILTER (WHERE year_month >= start) AS sales_qty,
       sum(sales_qty) FILTER (WHERE year_month < start) AS last_year_qty
FROM new_sales JOIN periods
  ON year_month BETWEEN start AND 202408 OR year_month BETWEEN start - 100 AND 202308
GROUP BY period, client_code, product_code
"""
