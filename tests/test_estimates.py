"""Sketch and sampling reports against exact answers computed here."""

from __future__ import annotations

import duckdb
import pytest

from martloom import jobs
from martloom.plans.reference_sql import STAR_CTES

FOLDERS = ["sf0.01", "odd"]


def _sql(folder, sql):
    con = duckdb.connect()
    for t in ["sales_raw"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_customers_within_five_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = {
        (y, m): (n, lines)
        for y, m, n, lines in _sql(
            path,
            r"SELECT year(order_date), month(order_date), count(DISTINCT regexp_replace(customer_id, '[ \t\n\r\x0B\f]', '', 'g')), count(*) "
            "FROM sales_raw WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2",
        )
    }
    got = {(r.year, r.month): (r.approx_customers, r.line_count) for r in jobs.approx_distinct_customers_by_month(spark, path).collect()}
    assert set(got) == set(exact)
    for k, (n, lines) in exact.items():
        assert abs(got[k][0] - n) <= 0.05 * n
        assert got[k][1] == lines


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_rank_error(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    values = {}
    for cat, s in _sql(path, "WITH " + STAR_CTES + " SELECT p.category, f.sales FROM f JOIN dim_product p USING (product_sk)"):
        values.setdefault(cat, []).append(s)
    got = jobs.approx_sales_quantiles_by_category(spark, path).collect()
    assert {r.category for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.category])
        n = len(xs)
        assert r.facts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = max(1, (q - 0.01) * n), min(n, (q + 0.01) * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(lo <= k <= hi for k in ranks), (r.category, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_customers_bounds(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = _sql(
        path,
        r"SELECT regexp_replace(customer_id, '[ \t\n\r\x0B\f]', '', 'g') c, count(*) FROM sales_raw WHERE customer_id IS NOT NULL GROUP BY 1",
    )
    n = sum(k for _, k in rows)
    share = {c: k / n for c, k in rows}
    got = {r.customer_id: r.est_share for r in jobs.approx_top_customers(spark, path).collect()}
    assert {c for c, s in share.items() if s >= 0.02} <= set(got)
    assert all(share[c] >= 0.01 and abs(share[c] - s) <= 0.005 for c, s in got.items())


def test_sampled_sales_interval_is_sane(spark, data_root):
    path = f"{data_root}/sf0.1"
    rows = jobs.sampled_sales_by_region(spark, path).collect()
    assert rows
    for r in rows:
        assert r.ci_low <= r.est_sales <= r.ci_high
        assert r.sampled_lines > 0


def test_forecast_has_three_future_months_per_category(spark, data_root):
    path = f"{data_root}/sf0.01"
    rows = jobs.monthly_sales_forecast(spark, path).collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r.category, []).append((r.year, r.month, r.horizon, r.forecast_sales))
    assert by_cat
    for cat, fs in by_cat.items():
        assert sorted(h for _, _, h, _ in fs) == [1, 2, 3]
        assert all(f >= 0 for *_, f in fs)


@pytest.mark.parametrize("cut", ["2025-10-01", "2026-07-01"])
def test_forecast_held_out_accuracy(spark, data_root, cut):
    """Fit on orders before ``cut``, forecast the next three months, compare
    with what the full data shows for them."""
    import tempfile

    from pyspark.sql import functions as F

    from martloom.plans import estimates as E
    from martloom.plans.load import build_warehouse_from, read_table

    staged = read_table(spark, f"{data_root}/sf0.01", "sales_raw")
    full = build_warehouse_from(staged, tempfile.mkdtemp(prefix="full-"))
    history = build_warehouse_from(staged.where(F.col("order_date") < cut), tempfile.mkdtemp(prefix="hist-"))
    per, m0, _ = E._category_months(full.star)
    actual = {(r.category, (m0 + r.t) // 12, (m0 + r.t) % 12 + 1): float(r.y) for r in per.collect()}
    errors = []
    for r in E.monthly_sales_forecast(history.star).collect():
        if r.category is None:
            continue
        a = actual[(r.category, r.year, r.month)]
        errors.append(abs(r.forecast_sales - a) / a)
    assert len(errors) == 9
    assert sum(errors) / len(errors) < 0.25


def test_sampled_estimate_is_close_to_exact(spark, data_root):
    path = f"{data_root}/sf0.1"
    exact = {
        r: float(s)
        for r, s in _sql(path, "SELECT nullif(trim(region, ' '), ''), sum(coalesce(sales, 0)) FROM sales_raw GROUP BY 1")
    }
    for r in jobs.sampled_sales_by_region(spark, path).collect():
        half_width = (r.ci_high - r.ci_low) / 2
        # Four standard errors: far outside that is a bug, not bad luck.
        assert abs(r.est_sales - exact[r.region]) <= 2.05 * half_width, r


def test_low_but_whole_months_stay_in_the_history(spark):
    import datetime as dt

    from martloom.plans.estimates import _whole_months

    # Sales that fall to a tenth in winter, one mistyped date before and one after.
    lines = [1] + [100 if k % 12 in (0, 1, 11) else 1000 for k in range(24300, 24326)] + [2]
    per = spark.createDataFrame([(24299 + k, "a", n, float(n)) for k, n in enumerate(lines)], "m int, category string, n long, y double")
    assert _whole_months(per) == (24300, 24325)
    # 24325 is February 2027.
    assert _whole_months(per, dt.date(2027, 3, 1)) == (24300, 24325)
    assert _whole_months(per, dt.date(2027, 2, 28)) == (24300, 24324)
