"""Reference SQL (DuckDB dialect) for the customer history, repeated batches, extracts and
product demand; see :mod:`martloom.plans.reference_sql`."""

from __future__ import annotations

from martloom.plans.reference_sql import STAR_CTES, _clean, _key
from martloom.schema import CUSTOMER_ATTRS, PRODUCT_ATTRS, SOURCE_COLUMNS

_ATTRS = ", ".join(CUSTOMER_ATTRS)
_IN_TIME = "PARTITION BY customer_id ORDER BY loaded_at"

HISTORY_CTES = f"""
loads AS (
  SELECT {_key('customer_id')} AS customer_id, loaded_at, {', '.join(f"max({_clean(a)}) AS {a}" for a in CUSTOMER_ATTRS)}
  FROM sales_raw WHERE customer_id IS NOT NULL GROUP BY 1, 2
),
standing AS (
  SELECT customer_id, loaded_at,
         {', '.join(f"last_value({a} IGNORE NULLS) OVER ({_IN_TIME} ROWS UNBOUNDED PRECEDING) AS {a}" for a in CUSTOMER_ATTRS)}
  FROM loads
),
marked AS (
  SELECT *, row_number() OVER ({_IN_TIME}) = 1 {''.join(f" OR {a} IS DISTINCT FROM lag({a}) OVER ({_IN_TIME})" for a in CUSTOMER_ATTRS)} AS opens FROM standing
),
history AS (
  SELECT customer_id, CAST(row_number() OVER ({_IN_TIME}) AS INTEGER) AS version, loaded_at AS valid_from,
         lead(loaded_at) OVER ({_IN_TIME}) AS valid_to, lead(loaded_at) OVER ({_IN_TIME}) IS NULL AS is_current, {_ATTRS}
  FROM marked WHERE opens
)"""

CUSTOMER_HISTORY_SQL = f"WITH {HISTORY_CTES} SELECT * FROM history"

UNDO_RESTAGED_BATCHES_SQL = f"""
WITH lines AS (SELECT DISTINCT batch_id, to_json(row({', '.join(SOURCE_COLUMNS)}))::VARCHAR AS line FROM sales_raw),
batches AS (
  SELECT batch_id, min(loaded_at) AS at, count(*) AS n, CAST(coalesce(sum(sales), 0) AS DECIMAL(24,2)) AS sales FROM sales_raw GROUP BY 1
),
sizes AS (SELECT batch_id, count(*) AS lines FROM lines GROUP BY 1),
shared AS (
  SELECT b.batch_id, a.batch_id AS other, count(*) AS lines FROM lines b JOIN lines a ON a.line = b.line AND a.batch_id <> b.batch_id GROUP BY 1, 2
)
SELECT b.batch_id, min_by(a.batch_id, row(a.at, a.batch_id)) AS original_batch_id, any_value(b.n) AS rows_removed, any_value(b.sales) AS sales_removed
FROM shared s JOIN sizes z ON z.batch_id = s.batch_id AND z.lines = s.lines
JOIN batches b ON b.batch_id = s.batch_id JOIN batches a ON a.batch_id = s.other
WHERE (a.at, a.batch_id) < (b.at, b.batch_id)
GROUP BY b.batch_id
"""

_FACTS = """
facts AS (
  SELECT f.*, c.customer_id, od.full_date AS order_date, od.year, sd.full_date AS ship_date
  FROM fact_sales f JOIN dim_customer c USING (customer_sk) JOIN dim_date od ON od.date_sk = f.order_date_sk
  LEFT JOIN dim_date sd ON sd.date_sk = f.ship_date_sk
)"""

DASHBOARD_EXTRACT_SQL = f"""
WITH {STAR_CTES}, {_FACTS}
SELECT f.dd_order_id AS order_id, f.order_date, d.year, d.quarter, d.month, d.day_of_week, d.is_weekend, f.ship_date, m.ship_mode,
       c.customer_id, {', '.join(f"c.{a}" for a in CUSTOMER_ATTRS)}, p.product_id, {', '.join(f"p.{a}" for a in PRODUCT_ATTRS)}, f.sales
FROM facts f JOIN dim_date d ON d.date_sk = f.order_date_sk LEFT JOIN dim_ship_mode m USING (ship_mode_sk)
JOIN dim_customer c USING (customer_sk) JOIN dim_product p USING (product_sk)
"""

OPEN_ORDER_BACKLOG_SQL = f"""
WITH {STAR_CTES}, {_FACTS},
o AS (SELECT dd_order_id, any_value(order_date) AS placed, any_value(ship_date) AS shipped, sum(sales) AS value FROM facts GROUP BY 1)
SELECT full_date AS day,
       (SELECT count(*) FROM o WHERE placed = full_date) AS placed,
       (SELECT count(*) FROM o WHERE shipped = full_date) AS shipped,
       (SELECT count(*) FROM o WHERE placed = full_date AND shipped IS NULL) AS no_ship_date,
       (SELECT count(*) FROM o WHERE placed <= full_date AND shipped > full_date) AS open_orders,
       CAST(coalesce((SELECT sum(value) FROM o WHERE placed <= full_date AND shipped > full_date), 0) AS DECIMAL(24,2)) AS open_value
FROM dim_date
"""

PRODUCT_DEMAND_PROFILE_SQL = f"""
WITH {STAR_CTES}, {_FACTS},
last AS (SELECT date_trunc('month', max(loaded_at))::DATE AS month FROM sales_raw),
per AS (
  SELECT product_sk, date_trunc('month', order_date)::DATE AS month, count(*) AS n FROM facts
  WHERE date_trunc('month', order_date) < (SELECT month FROM last) GROUP BY 1, 2
),
sums AS (
  SELECT product_sk, date_diff('month', min(month), (SELECT month FROM last)) AS months, count(*) AS sold, sum(n) AS items, sum(n * n) AS squares
  FROM per GROUP BY 1
)
SELECT product_id, CAST(months AS INTEGER) AS months, CAST(sold AS INTEGER) AS months_sold, CAST(items AS BIGINT) AS items,
       items::DOUBLE / months AS avg_demand, sqrt((squares * months - items * items)::DOUBLE) / months AS std_demand,
       sqrt((squares * months - items * items)::DOUBLE) / items AS variation
FROM sums JOIN dim_product USING (product_sk)
"""

SALES_BY_REGION_AT_ORDER_SQL = f"""
WITH {STAR_CTES}, {_FACTS}, {HISTORY_CTES},
versioned AS (
  SELECT f.year, f.sales, h.region AS own, n.region AS present
  FROM (SELECT f.*, coalesce((SELECT max(version) FROM history h WHERE h.customer_id = f.customer_id AND h.valid_from::DATE <= f.order_date), 1) AS version FROM facts f) f
  JOIN history h USING (customer_id, version) JOIN history n ON n.customer_id = f.customer_id AND n.is_current
),
both_roles AS (
  SELECT year, own AS region, 1 AS t, sales AS st, 0 AS n, 0::DECIMAL(14,2) AS sn FROM versioned
  UNION ALL SELECT year, present, 0, 0::DECIMAL(14,2), 1, sales FROM versioned
)
SELECT year, region, CAST(sum(t) AS BIGINT) AS lines_then, CAST(sum(st) AS DECIMAL(24,2)) AS sales_then,
       CAST(sum(n) AS BIGINT) AS lines_now, CAST(sum(sn) AS DECIMAL(24,2)) AS sales_now
FROM both_roles GROUP BY 1, 2
"""

EXTRACT_SQL = {
    "customer_history": CUSTOMER_HISTORY_SQL,
    "undo_restaged_batches": UNDO_RESTAGED_BATCHES_SQL,
    "publish_dashboard_extract": DASHBOARD_EXTRACT_SQL,
    "open_order_backlog": OPEN_ORDER_BACKLOG_SQL,
    "product_demand_profile": PRODUCT_DEMAND_PROFILE_SQL,
    "sales_by_region_at_order": SALES_BY_REGION_AT_ORDER_SQL,
}
