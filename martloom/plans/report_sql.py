"""Reference SQL (DuckDB dialect) for the staging profiles, master-table
maintenance, replays and the exact stream results.

Like :mod:`martloom.plans.reference_sql`, each constant is a self-contained
query over the input tables registered as views under their names; the test
suite compares the Spark jobs with them.
"""

from __future__ import annotations

from martloom.plans.reference_sql import STAR_CTES, _clean, _key

_SOURCE = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
    "sub_category", "product_name", "sales",
]
_TEXT = set(_SOURCE) - {"row_id", "order_date", "ship_date", "sales"}
_CUSTOMER_ATTRS = ["customer_name", "segment", "country", "city", "state", "postal_code", "region"]
_PRODUCT_ATTRS = ["product_name", "category", "sub_category"]


def _null_row(c: str) -> str:
    if c in _TEXT:
        blank = f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '')"
        padded = f"count(*) FILTER (WHERE trim({c}, ' ') <> '' AND trim({c}, ' ') <> {c})"
    else:
        blank = padded = "CAST(0 AS BIGINT)"
    return f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, {blank} AS blank_count, {padded} AS padded_count FROM sales_raw"


STAGING_NULL_REPORT_SQL = "\nUNION ALL\n".join(_null_row(c) for c in _SOURCE)


def _conflicts(id_col: str, attrs: list[str]) -> str:
    unions = "\nUNION ALL\n".join(
        f"SELECT {_key(id_col)} AS {id_col}, '{a}' AS attribute, {_clean(a)} AS value FROM sales_raw WHERE {id_col} IS NOT NULL"
        for a in attrs
    )
    return f"""
SELECT {id_col}, attribute, count(DISTINCT value) AS distinct_values, max(value) AS surviving_value
FROM ({unions}) WHERE value IS NOT NULL
GROUP BY {id_col}, attribute HAVING count(DISTINCT value) > 1
"""


CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = _conflicts("customer_id", _CUSTOMER_ATTRS)
PRODUCT_ATTRIBUTE_CONFLICTS_SQL = _conflicts("product_id", _PRODUCT_ATTRS)

ORDER_ATTRIBUTE_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT trim(order_id, ' ') AS order_id, count(*) AS line_count,
         count(DISTINCT order_date) AS n_order_dates, count(DISTINCT ship_date) AS n_ship_dates,
         count(DISTINCT {_clean('ship_mode')}) AS n_ship_modes, count(DISTINCT {_key('customer_id')}) AS n_customers
  FROM sales_raw WHERE order_id IS NOT NULL GROUP BY trim(order_id, ' ')
) WHERE n_order_dates > 1 OR n_ship_dates > 1 OR n_ship_modes > 1 OR n_customers > 1
"""

REPEATED_STAGED_ROWS_SQL = f"""
SELECT {', '.join(_SOURCE)}, count(*) AS copies, count(DISTINCT batch_id) AS batches
FROM sales_raw GROUP BY {', '.join(_SOURCE)} HAVING count(*) > 1
"""

LATE_ROW_REPORT_SQL = """
SELECT batch_id, min(loaded_at) AS loaded_at, count(*) AS row_count,
       count(*) FILTER (WHERE order_date < CAST(loaded_at AS DATE) - INTERVAL 14 DAY) AS late_count,
       count(*) FILTER (WHERE order_date IS NULL) AS null_date_count, min(order_date) AS oldest_order_date
FROM sales_raw GROUP BY batch_id
"""

LOAD_RECONCILIATION_SQL = "WITH " + STAR_CTES + """
SELECT outcome, count(*) AS row_count, CAST(coalesce(sum(sales), 0) AS DECIMAL(24,2)) AS sales_sum FROM (
  SELECT s.sales, CASE WHEN s.order_id IS NULL THEN 'no_order_id'
                       WHEN s.product_id IS NULL THEN 'no_product_id'
                       WHEN o.order_id IS NULL THEN 'order_not_loaded'
                       ELSE 'loaded' END AS outcome
  FROM sales_raw s LEFT JOIN orders o ON o.order_id = trim(s.order_id, ' ')
) GROUP BY outcome
"""

SHIP_LEAD_TIME_BY_MODE_SQL = "WITH " + STAR_CTES + """
SELECT ship_mode, count(*) AS orders, avg(ship_date - order_date) AS avg_days,
       CAST(min(ship_date - order_date) AS INTEGER) AS min_days, CAST(max(ship_date - order_date) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE ship_date - order_date < 0) AS early_ships
FROM orders WHERE ship_mode IS NOT NULL AND ship_date IS NOT NULL GROUP BY ship_mode
"""

SHIP_MODE_MIX_BY_REGION_SQL = "WITH " + STAR_CTES + """
SELECT region, ship_mode, count(*) AS orders,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY region) AS order_share
FROM orders JOIN customers USING (customer_key) GROUP BY region, ship_mode
"""

MASTER_FOREIGN_KEY_ORPHANS_SQL = """
SELECT order_key, order_id, customer_key FROM order_master o
WHERE customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_key = o.customer_key)
"""


def _rule_nn(t: str, c: str) -> str:
    return f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"


def _rule_uq(t: str, c: str) -> str:
    return (
        f"SELECT '{t}', 'unique:{c}', CAST(coalesce(sum(n), 0) AS BIGINT) FROM "
        f"(SELECT count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    )


MASTER_CONSTRAINT_CHECK_SQL = "\nUNION ALL\n".join(
    [
        _rule_nn("customer_master", "customer_key"), _rule_nn("customer_master", "customer_id"),
        _rule_uq("customer_master", "customer_key"), _rule_uq("customer_master", "customer_id"),
        _rule_nn("product_master", "product_key"), _rule_nn("product_master", "product_id"),
        _rule_uq("product_master", "product_key"), _rule_uq("product_master", "product_id"),
        _rule_nn("order_master", "order_key"), _rule_nn("order_master", "order_id"),
        _rule_nn("order_master", "customer_key"), _rule_nn("order_master", "order_date"),
        _rule_uq("order_master", "order_key"), _rule_uq("order_master", "order_id"),
        "SELECT 'order_master', 'foreign_key:customer_key', count(*) FROM order_master o WHERE customer_key IS NOT NULL "
        "AND NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_key = o.customer_key)",
    ]
)

_UPSERT_CUSTOMERS = f"""
src AS (
  SELECT {_key('customer_id')} AS customer_id, {', '.join(f"max({_clean(a)}) AS {a}" for a in _CUSTOMER_ATTRS)}
  FROM sales_raw WHERE customer_id IS NOT NULL GROUP BY 1
),
m AS (SELECT coalesce(max(customer_key), 0) AS m FROM customer_master),
upserted AS (
  SELECT t.customer_key, t.customer_id, {', '.join(f"s.{a}" for a in _CUSTOMER_ATTRS)}
  FROM customer_master t JOIN src s USING (customer_id)
  UNION ALL
  SELECT t.customer_key, t.customer_id, {', '.join(f"t.{a}" for a in _CUSTOMER_ATTRS)}
  FROM customer_master t WHERE t.customer_id NOT IN (SELECT customer_id FROM src)
  UNION ALL
  SELECT m.m + row_number() OVER (ORDER BY s.customer_id), s.customer_id, {', '.join(f"s.{a}" for a in _CUSTOMER_ATTRS)}
  FROM src s, m WHERE s.customer_id NOT IN (SELECT customer_id FROM customer_master)
)
"""

UPSERT_CUSTOMER_MASTER_SQL = "WITH " + _UPSERT_CUSTOMERS + "SELECT * FROM upserted"

UPSERT_PRODUCT_MASTER_SQL = f"""
WITH src AS (
  SELECT {_key('product_id')} AS product_id, {', '.join(f"max({_clean(a)}) AS {a}" for a in _PRODUCT_ATTRS)}
  FROM sales_raw WHERE product_id IS NOT NULL GROUP BY 1
),
m AS (SELECT coalesce(max(product_key), 0) AS m FROM product_master)
SELECT t.product_key, t.product_id, {', '.join(f"s.{a}" for a in _PRODUCT_ATTRS)}
FROM product_master t JOIN src s USING (product_id)
UNION ALL
SELECT t.product_key, t.product_id, {', '.join(f"t.{a}" for a in _PRODUCT_ATTRS)}
FROM product_master t WHERE t.product_id NOT IN (SELECT product_id FROM src)
UNION ALL
SELECT m.m + row_number() OVER (ORDER BY s.product_id), s.product_id, {', '.join(f"s.{a}" for a in _PRODUCT_ATTRS)}
FROM src s, m WHERE s.product_id NOT IN (SELECT product_id FROM product_master)
"""

INSERT_NEW_ORDERS_SQL = "WITH " + _UPSERT_CUSTOMERS + f""",
cand AS (
  SELECT trim(s.order_id, ' ') AS order_id, s.order_date, s.ship_date, {_clean('s.ship_mode')} AS ship_mode,
         {_key('s.customer_id')} AS customer_id
  FROM sales_raw s WHERE s.order_id IS NOT NULL AND s.order_date IS NOT NULL AND s.customer_id IS NOT NULL
),
win AS (
  SELECT c.*, u.customer_key, row_number() OVER (PARTITION BY c.order_id ORDER BY c.order_date ASC NULLS LAST,
         c.ship_date ASC NULLS LAST, c.ship_mode ASC NULLS LAST, c.customer_id ASC NULLS LAST) AS rn
  FROM cand c JOIN upserted u ON u.customer_id = c.customer_id
),
om AS (SELECT max(order_key) AS m FROM order_master)
SELECT order_key, order_id, customer_key, order_date, ship_date, ship_mode FROM order_master
UNION ALL
SELECT om.m + row_number() OVER (ORDER BY w.order_id), w.order_id, w.customer_key, w.order_date, w.ship_date, w.ship_mode
FROM win w, om WHERE w.rn = 1 AND w.order_id NOT IN (SELECT order_id FROM order_master)
"""

DELETE_ORDERS_CASCADE_SQL = "WITH " + STAR_CTES + """,
req AS (SELECT trim(order_id, ' ') AS order_id, min(requested_at) AS first_requested_at FROM order_deletions GROUP BY 1)
SELECT o.order_key, o.order_id, count(i.order_key) AS items_deleted,
       CAST(coalesce(sum(i.line_total), 0) AS DECIMAL(24,2)) AS sales_deleted, r.first_requested_at
FROM orders o JOIN req r USING (order_id) LEFT JOIN order_items i ON i.order_key = o.order_key
GROUP BY o.order_key, o.order_id, r.first_requested_at
"""

_CANDS = f"""
SELECT trim(order_id, ' ') AS order_id, order_date, ship_date, {_clean('ship_mode')} AS ship_mode,
       {_key('customer_id')} AS customer_id, batch_id, loaded_at
FROM sales_raw WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL
"""

REPLAY_BATCHES_IN_ORDER_SQL = f"""
WITH c AS ({_CANDS}),
w AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id, order_date ASC NULLS LAST,
         ship_date ASC NULLS LAST, ship_mode ASC NULLS LAST, customer_id ASC NULLS LAST) AS rn FROM c
)
SELECT row_number() OVER (ORDER BY batch_id, order_id) AS order_key, order_id, customer_id, order_date, ship_date,
       ship_mode, batch_id AS first_batch_id
FROM w WHERE rn = 1
"""

STREAM_NEW_ORDERS_SQL = f"""
WITH c AS ({_CANDS}),
w AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, batch_id, order_date ASC NULLS LAST,
         ship_date ASC NULLS LAST, ship_mode ASC NULLS LAST, customer_id ASC NULLS LAST) AS rn FROM c
)
SELECT order_id, customer_id, order_date, ship_date, ship_mode, batch_id AS first_batch_id FROM w WHERE rn = 1
"""

STREAM_MONTHLY_SALES_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, count(*) AS line_count,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(24,2)) AS total_sales
FROM sales_raw WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_DAILY_SALES_WITH_LATENESS_SQL = """
SELECT order_date,
  count(*) FILTER (WHERE NOT late) AS on_time_lines,
  CAST(coalesce(sum(sales) FILTER (WHERE NOT late), 0) AS DECIMAL(24,2)) AS on_time_sales,
  count(*) FILTER (WHERE late) AS late_lines,
  CAST(coalesce(sum(sales) FILTER (WHERE late), 0) AS DECIMAL(24,2)) AS late_sales
FROM (SELECT *, order_date < CAST(loaded_at AS DATE) - INTERVAL 30 DAY AS late FROM sales_raw WHERE order_date IS NOT NULL)
GROUP BY order_date
"""

STREAM_DEDUP_STAGED_ROWS_SQL = f"""
SELECT {', '.join(_SOURCE)}, first_batch_id, first_loaded_at FROM (
  SELECT {', '.join(_SOURCE)}, batch_id AS first_batch_id, loaded_at AS first_loaded_at,
         row_number() OVER (PARTITION BY {', '.join(_SOURCE)} ORDER BY loaded_at, batch_id) AS rn
  FROM sales_raw
) WHERE rn = 1
"""

CATEGORY_PAIR_AFFINITY_SQL = "WITH " + STAR_CTES + """,
os AS (SELECT DISTINCT f.dd_order_id, p.sub_category FROM f JOIN dim_product p USING (product_sk) WHERE p.sub_category IS NOT NULL),
n AS (SELECT count(DISTINCT dd_order_id) AS n FROM f),
share AS (SELECT sub_category, count(*) AS k FROM os GROUP BY sub_category)
SELECT a.sub_category AS sub_category_a, b.sub_category AS sub_category_b, count(*) AS orders_together,
       CAST(count(*) AS DOUBLE) / n.n AS support,
       (CAST(count(*) AS DOUBLE) / n.n) / ((CAST(sa.k AS DOUBLE) / n.n) * (CAST(sb.k AS DOUBLE) / n.n)) AS lift
FROM os a JOIN os b ON a.dd_order_id = b.dd_order_id AND a.sub_category < b.sub_category
JOIN share sa ON sa.sub_category = a.sub_category JOIN share sb ON sb.sub_category = b.sub_category, n
GROUP BY a.sub_category, b.sub_category, sa.k, sb.k, n.n
"""

CUSTOMER_SALES_CONCENTRATION_SQL = "WITH " + STAR_CTES + """,
per AS (SELECT customer_sk, sum(sales) AS s FROM f GROUP BY 1),
ranked AS (SELECT s, row_number() OVER (ORDER BY s DESC) AS rn, count(*) OVER () AS n, sum(s) OVER () AS total FROM per)
SELECT CAST(p AS INT) AS top_percent, max((n * p + 99) // 100) AS customers, CAST(sum(s) AS DECIMAL(24,2)) AS total_sales,
       CASE WHEN max(total) <> 0 THEN CAST(sum(s) AS DOUBLE) / CAST(max(total) AS DOUBLE) END AS sales_share
FROM ranked, (VALUES (1), (5), (10), (20)) v(p) WHERE rn <= (n * p + 99) // 100 GROUP BY p
"""

CATEGORY_SALES_TREND_SQL = "WITH " + STAR_CTES + """,
cm AS (SELECT p.category, year * 12 + month - 1 AS m, sum(sales) AS y FROM f JOIN dim_product p USING (product_sk) GROUP BY 1, 2),
b AS (SELECT min(m) AS lo, max(m) - min(m) + 1 AS months FROM cm),
s AS (
  SELECT cm.category, b.months, CAST(sum(cm.y) AS DOUBLE) AS sy, CAST(sum((cm.m - b.lo) * cm.y) AS DOUBLE) AS sty
  FROM cm, b GROUP BY cm.category, b.months
),
k AS (
  SELECT *, CAST(months AS DOUBLE) AS bm,
         CAST(months AS DOUBLE) * (CAST(months AS DOUBLE) - 1) / 2 AS st,
         (CAST(months AS DOUBLE) - 1) * CAST(months AS DOUBLE) * (2 * CAST(months AS DOUBLE) - 1) / 6 AS stt
  FROM s
),
fit AS (
  SELECT category, months, sy, st, bm,
         CASE WHEN bm * stt - st * st <> 0 THEN (bm * sty - st * sy) / (bm * stt - st * st) ELSE 0.0 END AS slope
  FROM k
)
SELECT category, CAST(months AS INTEGER) AS months, slope, (sy - slope * st) / bm AS intercept FROM fit
"""

REPORT_SQL = {
    "staging_null_report": STAGING_NULL_REPORT_SQL,
    "customer_attribute_conflicts": CUSTOMER_ATTRIBUTE_CONFLICTS_SQL,
    "product_attribute_conflicts": PRODUCT_ATTRIBUTE_CONFLICTS_SQL,
    "order_attribute_conflicts": ORDER_ATTRIBUTE_CONFLICTS_SQL,
    "repeated_staged_rows": REPEATED_STAGED_ROWS_SQL,
    "late_row_report": LATE_ROW_REPORT_SQL,
    "load_reconciliation": LOAD_RECONCILIATION_SQL,
    "ship_lead_time_by_mode": SHIP_LEAD_TIME_BY_MODE_SQL,
    "ship_mode_mix_by_region": SHIP_MODE_MIX_BY_REGION_SQL,
    "master_foreign_key_orphans": MASTER_FOREIGN_KEY_ORPHANS_SQL,
    "master_constraint_check": MASTER_CONSTRAINT_CHECK_SQL,
    "upsert_customer_master": UPSERT_CUSTOMER_MASTER_SQL,
    "upsert_product_master": UPSERT_PRODUCT_MASTER_SQL,
    "insert_new_orders": INSERT_NEW_ORDERS_SQL,
    "delete_orders_cascade": DELETE_ORDERS_CASCADE_SQL,
    "replay_batches_in_order": REPLAY_BATCHES_IN_ORDER_SQL,
    "stream_new_orders": STREAM_NEW_ORDERS_SQL,
    "stream_monthly_sales": STREAM_MONTHLY_SALES_SQL,
    "stream_daily_sales_with_lateness": STREAM_DAILY_SALES_WITH_LATENESS_SQL,
    "stream_dedup_staged_rows": STREAM_DEDUP_STAGED_ROWS_SQL,
    "category_pair_affinity": CATEGORY_PAIR_AFFINITY_SQL,
    "category_sales_trend": CATEGORY_SALES_TREND_SQL,
    "customer_sales_concentration": CUSTOMER_SALES_CONCENTRATION_SQL,
}

# Streamed incremental load: header tables as in the one-pass load; a line
# becomes an item when its order existed once its own batch was loaded.
STREAM_OPERATIONAL_LOAD_SQL = "WITH " + STAR_CTES + f""",
firsts AS (
  SELECT trim(order_id, ' ') AS order_id, min(batch_id) AS first_batch
  FROM sales_raw WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY 1
)
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'orders', count(*) FROM orders
UNION ALL SELECT 'order_items', count(*)
  FROM sales_raw s JOIN firsts f ON f.order_id = trim(s.order_id, ' ')
  WHERE s.order_id IS NOT NULL AND s.product_id IS NOT NULL AND f.first_batch <= s.batch_id
"""

REPORT_SQL["stream_operational_load"] = STREAM_OPERATIONAL_LOAD_SQL
