"""Reference SQL (DuckDB dialect) for the loads and star reports.

Each constant is a self-contained query over the input tables registered as
views under their names (``sales_raw``, ``customer_master`` ...).  The test
suite runs them in DuckDB and compares the results with the Spark jobs.
They restate the rules plainly (global ``row_number`` windows, per-order
``row_number`` winners), with no regard for scale.

DuckDB differs from Spark in ways that matter here: its ``trim`` also strips
no-break spaces (so ``trim(x, ' ')`` is used), and it sorts NULLs last in
both directions (so every window states its NULL order).
"""

from __future__ import annotations

_WS = r"'[ \t\n\r\x0B\f]'"


def _key(col: str) -> str:
    return f"regexp_replace({col}, {_WS}, '', 'g')"


def _clean(col: str) -> str:
    return f"nullif(trim({col}, ' '), '')"


_CUSTOMER_ATTRS = ["customer_name", "segment", "country", "city", "state", "postal_code", "region"]
_PRODUCT_ATTRS = ["product_name", "category", "sub_category"]

# Operational tables and star, as CTEs every report query builds on.
STAR_CTES = f"""
c_rows AS (
  SELECT {_key('customer_id')} AS customer_id,
         {', '.join(f"{_clean(a)} AS {a}" for a in _CUSTOMER_ATTRS)}
  FROM sales_raw WHERE customer_id IS NOT NULL
),
customers AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id,
         {', '.join(f"max({a}) AS {a}" for a in _CUSTOMER_ATTRS)}
  FROM c_rows GROUP BY customer_id
),
p_rows AS (
  SELECT {_key('product_id')} AS product_id,
         {', '.join(f"{_clean(a)} AS {a}" for a in _PRODUCT_ATTRS)}
  FROM sales_raw WHERE product_id IS NOT NULL
),
products AS (
  SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id,
         {', '.join(f"max({a}) AS {a}" for a in _PRODUCT_ATTRS)}
  FROM p_rows GROUP BY product_id
),
o_cand AS (
  SELECT trim(s.order_id, ' ') AS order_id, s.order_date, s.ship_date,
         {_clean('s.ship_mode')} AS ship_mode, {_key('s.customer_id')} AS customer_id
  FROM sales_raw s
  WHERE s.order_id IS NOT NULL AND s.order_date IS NOT NULL AND s.customer_id IS NOT NULL
),
o_win AS (
  SELECT o.*, c.customer_key,
         row_number() OVER (PARTITION BY o.order_id ORDER BY o.order_date ASC NULLS LAST,
           o.ship_date ASC NULLS LAST, o.ship_mode ASC NULLS LAST, o.customer_id ASC NULLS LAST) AS rn
  FROM o_cand o JOIN customers c ON c.customer_id = o.customer_id
),
orders AS (
  SELECT row_number() OVER (ORDER BY order_id) AS order_key, order_id, customer_key,
         order_date, ship_date, ship_mode
  FROM o_win WHERE rn = 1
),
order_items AS (
  SELECT o.order_key, p.product_key, 1 AS quantity,
         CAST(coalesce(s.sales, 0) AS DECIMAL(14,2)) AS unit_price,
         CAST(coalesce(s.sales, 0) AS DECIMAL(14,2)) AS line_total
  FROM sales_raw s
  JOIN orders o ON o.order_id = trim(s.order_id, ' ')
  JOIN products p ON p.product_id = {_key('s.product_id')}
  WHERE s.order_id IS NOT NULL AND s.product_id IS NOT NULL
),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, customer_id,
         {', '.join(_CUSTOMER_ATTRS)}
  FROM customers
),
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_id) AS product_sk, product_id, {', '.join(_PRODUCT_ATTRS)}
  FROM products
),
dim_ship_mode AS (
  SELECT row_number() OVER (ORDER BY ship_mode) AS ship_mode_sk, ship_mode
  FROM (SELECT DISTINCT ship_mode FROM orders WHERE ship_mode IS NOT NULL)
),
d_bounds AS (
  SELECT least(min(order_date), min(ship_date)) AS lo, greatest(max(order_date), max(ship_date)) AS hi FROM orders
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_sk, CAST(d AS DATE) AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         CAST(isodow(d) AS INTEGER) AS day_of_week, isodow(d) IN (6, 7) AS is_weekend
  FROM d_bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE lo IS NOT NULL
),
fact_sales AS (
  SELECT dc.customer_sk, dp.product_sk,
         CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS order_date_sk,
         CAST(year(o.ship_date) * 10000 + month(o.ship_date) * 100 + day(o.ship_date) AS INTEGER) AS ship_date_sk,
         sm.ship_mode_sk, o.order_id AS dd_order_id, i.line_total AS sales
  FROM order_items i
  JOIN orders o ON o.order_key = i.order_key
  JOIN customers c ON c.customer_key = o.customer_key
  JOIN dim_customer dc ON dc.customer_id = c.customer_id
  JOIN products p ON p.product_key = i.product_key
  JOIN dim_product dp ON dp.product_id = p.product_id
  LEFT JOIN dim_ship_mode sm ON sm.ship_mode = o.ship_mode
),
f AS (
  SELECT *, CAST(order_date_sk // 10000 AS INTEGER) AS year, CAST(order_date_sk // 100 % 100 AS INTEGER) AS month
  FROM fact_sales
)
"""


def _with(body: str) -> str:
    return "WITH " + STAR_CTES + body


NORMALIZE_CUSTOMERS_SQL = _with("SELECT * FROM customers")
NORMALIZE_PRODUCTS_SQL = _with("SELECT * FROM products")
NORMALIZE_ORDERS_SQL = _with("SELECT * FROM orders")
DIM_CUSTOMER_SQL = _with("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = _with("SELECT * FROM dim_product")
DIM_SHIP_MODE_SQL = _with("SELECT * FROM dim_ship_mode")
DIM_DATE_SQL = _with("SELECT * FROM dim_date")

NORMALIZE_SALES_SQL = _with(
    """
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'orders', count(*) FROM orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
"""
)

BUILD_WAREHOUSE_SQL = _with(
    """
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_ship_mode', count(*) FROM dim_ship_mode
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
"""
)

_S = "CAST(sum(sales) AS DECIMAL(24,2))"

ROLLUP_YEAR_MONTH_SQL = _with(
    f"""
SELECT year, month, {_S} AS total_sales, CAST(GROUPING(year, month) AS INTEGER) AS grouping_id
FROM f GROUP BY ROLLUP (year, month) HAVING GROUPING(year, month) < 3
UNION ALL SELECT NULL, NULL, {_S}, 3 FROM f
"""
)

SALES_BY_QUARTER_SQL = _with(
    f"""
SELECT year, quarter, month, {_S} AS total_sales, CAST(GROUPING(year, quarter, month) AS INTEGER) AS grouping_id
FROM (SELECT *, CAST((month + 2) // 3 AS INTEGER) AS quarter FROM f)
GROUP BY ROLLUP (year, quarter, month) HAVING GROUPING(year, quarter, month) < 7
UNION ALL SELECT NULL, NULL, NULL, {_S}, 7 FROM f
"""
)

CUBE_REGION_SEGMENT_SQL = _with(
    f"""
SELECT region, segment, {_S} AS total_sales, CAST(GROUPING(region, segment) AS INTEGER) AS grouping_id
FROM f JOIN dim_customer USING (customer_sk)
GROUP BY CUBE (region, segment) HAVING GROUPING(region, segment) < 3
UNION ALL SELECT NULL, NULL, {_S}, 3 FROM f
"""
)

SALES_BY_GEOGRAPHY_SQL = _with(
    f"""
SELECT region, state, city, {_S} AS total_sales, CAST(GROUPING(region, state, city) AS INTEGER) AS grouping_id
FROM f JOIN dim_customer USING (customer_sk)
GROUP BY ROLLUP (region, state, city) HAVING GROUPING(region, state, city) < 7
UNION ALL SELECT NULL, NULL, NULL, {_S}, 7 FROM f
"""
)

SALES_BY_SUBCATEGORY_SQL = _with(
    f"""
SELECT category, sub_category, {_S} AS total_sales, CAST(GROUPING(category, sub_category) AS INTEGER) AS grouping_id
FROM f JOIN dim_product USING (product_sk)
GROUP BY ROLLUP (category, sub_category) HAVING GROUPING(category, sub_category) < 3
UNION ALL SELECT NULL, NULL, {_S}, 3 FROM f
"""
)

RANK_CATEGORY_BY_YEAR_SQL = _with(
    f"""
SELECT year, category, total_sales,
       CAST(rank() OVER (PARTITION BY year ORDER BY total_sales DESC NULLS FIRST) AS INTEGER) AS sales_rank
FROM (SELECT year, category, {_S} AS total_sales FROM f JOIN dim_product USING (product_sk) GROUP BY year, category)
"""
)

DENSE_RANK_CATEGORY_BY_SEGMENT_SQL = _with(
    f"""
SELECT segment, category, total_sales,
       CAST(dense_rank() OVER (PARTITION BY segment ORDER BY total_sales DESC NULLS FIRST) AS INTEGER) AS sales_dense_rank
FROM (SELECT segment, category, {_S} AS total_sales
      FROM f JOIN dim_customer USING (customer_sk) JOIN dim_product USING (product_sk) GROUP BY segment, category)
"""
)

TOP_CATEGORIES_PER_SEGMENT_SQL = _with(
    f"""
SELECT * FROM (
  SELECT segment, category, total_sales,
         CAST(dense_rank() OVER (PARTITION BY segment ORDER BY total_sales DESC NULLS FIRST) AS INTEGER) AS sales_dense_rank
  FROM (SELECT segment, category, {_S} AS total_sales
        FROM f JOIN dim_customer USING (customer_sk) JOIN dim_product USING (product_sk) GROUP BY segment, category)
) WHERE sales_dense_rank <= 3
"""
)

_MONTHLY = f"(SELECT year, month, {_S} AS total_sales FROM f GROUP BY year, month)"

MONTH_OVER_MONTH_SQL = _with(
    f"""
SELECT year, month, total_sales,
       lag(total_sales) OVER (ORDER BY year, month) AS prev_sales,
       CAST(total_sales - lag(total_sales) OVER (ORDER BY year, month) AS DECIMAL(25,2)) AS sales_change
FROM {_MONTHLY}
"""
)

LARGEST_MONTHLY_CHANGE_SQL = _with(
    f"""
, mom AS (
  SELECT year, month, total_sales, lag(total_sales) OVER (ORDER BY year, month) AS prev_sales,
         CAST(total_sales - lag(total_sales) OVER (ORDER BY year, month) AS DECIMAL(25,2)) AS sales_change
  FROM {_MONTHLY}
), ch AS (SELECT * FROM mom WHERE sales_change IS NOT NULL)
SELECT 'rise' AS direction, * FROM ch WHERE sales_change = (SELECT max(sales_change) FROM ch)
UNION ALL
SELECT 'fall', * FROM ch WHERE sales_change = (SELECT min(sales_change) FROM ch)
"""
)

RUNNING_TOTAL_BY_YEAR_SQL = _with(
    f"""
SELECT year, month, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(24,2)) AS ytd_sales
FROM {_MONTHLY}
"""
)

SALES_BY_SEGMENT_SQL = _with(
    f"""
SELECT segment, total_sales,
       CASE WHEN sum(total_sales) OVER () <> 0 THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER () AS DOUBLE) END AS sales_share,
       CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_position
FROM (SELECT segment, {_S} AS total_sales FROM f JOIN dim_customer USING (customer_sk) GROUP BY segment)
"""
)

BASKET_SIZE_DISTRIBUTION_SQL = _with(
    f"""
SELECT CAST(items AS BIGINT) AS items_per_order, count(*) AS orders, CAST(sum(v) AS DECIMAL(24,2)) AS total_sales
FROM (SELECT dd_order_id, count(*) AS items, sum(sales) AS v FROM f GROUP BY dd_order_id)
GROUP BY items
"""
)

CUSTOMER_LIFETIME_SUMMARY_SQL = _with(
    """
SELECT dc.customer_id, dc.segment,
       count(DISTINCT f.dd_order_id) AS orders, count(f.sales) AS items,
       CAST(coalesce(sum(f.sales), 0) AS DECIMAL(24,2)) AS total_sales,
       CAST(strptime(CAST(min(f.order_date_sk) AS VARCHAR), '%Y%m%d') AS DATE) AS first_order_date,
       CAST(strptime(CAST(max(f.order_date_sk) AS VARCHAR), '%Y%m%d') AS DATE) AS last_order_date,
       CASE WHEN count(DISTINCT f.dd_order_id) > 0
            THEN CAST(sum(f.sales) AS DOUBLE) / count(DISTINCT f.dd_order_id) END AS avg_order_value
FROM dim_customer dc LEFT JOIN f USING (customer_sk)
GROUP BY dc.customer_id, dc.segment
"""
)

REPEAT_PURCHASE_RATE_BY_YEAR_SQL = _with(
    """
SELECT year, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM (SELECT year, customer_sk, count(DISTINCT dd_order_id) AS n FROM f GROUP BY year, customer_sk)
GROUP BY year
"""
)

WEEKDAY_SALES_PROFILE_SQL = _with(
    f"""
SELECT d.day_of_week, d.is_weekend, count(DISTINCT f.dd_order_id) AS orders, count(*) AS items, {_S} AS total_sales
FROM f JOIN dim_date d ON d.date_sk = f.order_date_sk
GROUP BY d.day_of_week, d.is_weekend
"""
)

SALES_BY_SHIP_MONTH_SQL = _with(
    f"""
SELECT d.year, d.month, count(*) AS items, count(DISTINCT f.dd_order_id) AS orders, {_S} AS total_sales
FROM f LEFT JOIN dim_date d ON d.date_sk = f.ship_date_sk
GROUP BY d.year, d.month
"""
)

STATE_RANK_WITHIN_REGION_SQL = _with(
    f"""
SELECT region, state, total_sales,
       CAST(rank() OVER (PARTITION BY region ORDER BY total_sales DESC) AS INTEGER) AS state_rank,
       CASE WHEN sum(total_sales) OVER (PARTITION BY region) <> 0
            THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER (PARTITION BY region) AS DOUBLE) END AS region_share
FROM (SELECT region, state, {_S} AS total_sales FROM f JOIN dim_customer USING (customer_sk) GROUP BY region, state)
"""
)

TOP_PRODUCTS_PER_CATEGORY_SQL = _with(
    f"""
SELECT category, product_id, product_name, total_sales, sales_rank FROM (
  SELECT category, product_id, product_name, total_sales,
         CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
  FROM (SELECT dp.category, dp.product_id, dp.product_name, {_S} AS total_sales
        FROM f JOIN dim_product dp USING (product_sk) GROUP BY dp.category, dp.product_id, dp.product_name)
) WHERE sales_rank <= 5
"""
)

YEAR_OVER_YEAR_BY_CATEGORY_SQL = _with(
    f"""
, cy AS (SELECT year, category, {_S} AS total_sales FROM f JOIN dim_product USING (product_sk) GROUP BY year, category)
SELECT a.year, a.category, a.total_sales, b.total_sales AS prev_year_sales,
       CASE WHEN b.total_sales <> 0 THEN 100.0 * CAST(a.total_sales - b.total_sales AS DOUBLE) / CAST(b.total_sales AS DOUBLE) END
         AS yoy_change_pct
FROM cy a LEFT JOIN cy b ON b.year = a.year - 1 AND b.category IS NOT DISTINCT FROM a.category
"""
)

SALES_PIVOT_CATEGORY_BY_YEAR_SQL = _with(
    """
SELECT year,
  CAST(coalesce(sum(sales) FILTER (WHERE category = 'Furniture'), 0) AS DECIMAL(24,2)) AS furniture,
  CAST(coalesce(sum(sales) FILTER (WHERE category = 'Office Supplies'), 0) AS DECIMAL(24,2)) AS office_supplies,
  CAST(coalesce(sum(sales) FILTER (WHERE category = 'Technology'), 0) AS DECIMAL(24,2)) AS technology,
  CAST(coalesce(sum(sales) FILTER (WHERE category IS NULL OR category NOT IN ('Furniture', 'Office Supplies', 'Technology')), 0)
       AS DECIMAL(24,2)) AS other_category,
  CAST(sum(sales) AS DECIMAL(24,2)) AS total_sales
FROM f JOIN dim_product USING (product_sk) GROUP BY year
"""
)

ORDER_VALUE_BY_SEGMENT_MONTH_SQL = _with(
    """
SELECT year, month, segment, count(*) AS orders, CAST(sum(v) AS DECIMAL(24,2)) AS total_sales,
       CAST(sum(v) AS DOUBLE) / count(*) AS avg_order_value
FROM (SELECT dd_order_id, year, month, customer_sk, sum(sales) AS v FROM f GROUP BY dd_order_id, year, month, customer_sk)
JOIN dim_customer USING (customer_sk)
GROUP BY year, month, segment
"""
)

DORMANT_CUSTOMERS_SQL = _with(
    """
, last AS (
  SELECT customer_sk, CAST(strptime(CAST(max(order_date_sk) AS VARCHAR), '%Y%m%d') AS DATE) AS last_order_date,
         count(DISTINCT dd_order_id) AS orders, CAST(sum(sales) AS DECIMAL(24,2)) AS total_sales
  FROM f GROUP BY customer_sk
), d AS (SELECT max(last_order_date) AS d FROM last)
SELECT dc.customer_id, l.last_order_date, CAST(d.d - l.last_order_date AS INTEGER) AS days_inactive, l.orders, l.total_sales
FROM last l JOIN dim_customer dc USING (customer_sk), d
WHERE d.d - l.last_order_date > 365
"""
)

MONTHLY_COHORT_RETENTION_SQL = _with(
    """
, cm AS (SELECT DISTINCT customer_sk, year * 12 + month - 1 AS m FROM f)
, fm AS (SELECT customer_sk, min(m) AS first_m FROM cm GROUP BY customer_sk)
, sizes AS (SELECT first_m, count(*) AS cohort_size FROM fm GROUP BY first_m)
SELECT make_date(CAST(first_m // 12 AS INTEGER), CAST(first_m % 12 + 1 AS INTEGER), 1) AS cohort_month,
       CAST(m - first_m AS INTEGER) AS months_since, cohort_size, count(*) AS active_customers,
       CAST(count(*) AS DOUBLE) / cohort_size AS retention
FROM cm JOIN fm USING (customer_sk) JOIN sizes USING (first_m)
GROUP BY first_m, m - first_m, cohort_size
"""
)

NEW_VS_RETURNING_SALES_SQL = _with(
    """
, cm AS (SELECT customer_sk, year * 12 + month - 1 AS m, sum(sales) AS v FROM f GROUP BY customer_sk, year * 12 + month - 1)
, fm AS (SELECT customer_sk, min(m) AS first_m FROM cm GROUP BY customer_sk)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month,
       CASE WHEN m = first_m THEN 'new' ELSE 'returning' END AS customer_type,
       count(*) AS customers, CAST(sum(v) AS DECIMAL(24,2)) AS total_sales
FROM cm JOIN fm USING (customer_sk)
GROUP BY 1, 2, 3
"""
)

ROLLING_THREE_MONTH_SALES_SQL = _with(
    f"""
, mm AS (SELECT year * 12 + month - 1 AS m, total_sales FROM {_MONTHLY})
, grid AS (SELECT g AS m FROM (SELECT min(m) AS lo, max(m) AS hi FROM mm), range(lo, hi + 1) AS r(g))
SELECT CAST(grid.m // 12 AS INTEGER) AS year, CAST(grid.m % 12 + 1 AS INTEGER) AS month,
       CAST(coalesce(mm.total_sales, 0) AS DECIMAL(24,2)) AS total_sales,
       CAST(sum(coalesce(mm.total_sales, 0)) OVER (ORDER BY grid.m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
            AS DECIMAL(24,2)) AS rolling_3m_sales
FROM grid LEFT JOIN mm USING (m)
"""
)

PRODUCT_PARETO_ABC_SQL = _with(
    """
, pp AS (SELECT dp.product_id, CAST(sum(sales) AS DECIMAL(24,2)) AS total_sales FROM f JOIN dim_product dp USING (product_sk) GROUP BY dp.product_id)
, r AS (
  SELECT product_id, total_sales,
         row_number() OVER (ORDER BY total_sales DESC, product_id ASC) AS position,
         CASE WHEN sum(total_sales) OVER () <> 0 THEN
           CAST(sum(total_sales) OVER (ORDER BY total_sales DESC, product_id ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(total_sales) OVER () AS DOUBLE) END AS cumulative_share
  FROM pp)
SELECT product_id, total_sales, position, cumulative_share,
       CASE WHEN cumulative_share IS NULL THEN 'C' WHEN cumulative_share <= 0.8 THEN 'A'
            WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""
)

RFM_SCORES_SQL = _with(
    """
, c AS (
  SELECT customer_sk, max(order_date_sk) AS last_sk, count(DISTINCT dd_order_id) AS frequency,
         CAST(sum(sales) AS DECIMAL(24,2)) AS monetary
  FROM f GROUP BY customer_sk
), d AS (SELECT max(order_date_sk) AS d FROM f)
, r AS (
  SELECT customer_sk, CAST(strptime(CAST(d.d AS VARCHAR), '%Y%m%d') AS DATE)
           - CAST(strptime(CAST(last_sk AS VARCHAR), '%Y%m%d') AS DATE) AS recency_days, frequency, monetary
  FROM c, d)
SELECT dc.customer_id, CAST(recency_days AS INTEGER) AS recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM r JOIN dim_customer dc USING (customer_sk)
"""
)

SALES_ANOMALY_MONTHS_SQL = _with(
    f"""
, m AS {_MONTHLY}
, g AS (
  SELECT year, month, total_sales,
         count(*) OVER (PARTITION BY month) - 1 AS n,
         sum(total_sales) OVER (PARTITION BY month) - total_sales AS s,
         CAST(sum(CAST(total_sales * total_sales AS DECIMAL(38,4))) OVER (PARTITION BY month)
              - CAST(total_sales * total_sales AS DECIMAL(38,4)) AS DECIMAL(38,4)) AS ss
  FROM m
)
, st AS (
  SELECT year, month, total_sales,
         CAST(s AS DOUBLE) / n AS peer_mean,
         sqrt(greatest(CAST(n * ss - CAST(s * s AS DECIMAL(38,4)) AS DOUBLE), 0.0) / CAST(n * (n - 1) AS DOUBLE)) AS peer_std
  FROM g WHERE n >= 2
)
SELECT year, month, total_sales, peer_mean, peer_std,
       CASE WHEN peer_std <> 0 THEN (CAST(total_sales AS DOUBLE) - peer_mean) / peer_std END AS z_score
FROM st WHERE abs(CASE WHEN peer_std <> 0 THEN (CAST(total_sales AS DOUBLE) - peer_mean) / peer_std END) > 2
"""
)

STAR_REPORT_SQL = {
    "normalize_customers": NORMALIZE_CUSTOMERS_SQL,
    "normalize_products": NORMALIZE_PRODUCTS_SQL,
    "normalize_orders": NORMALIZE_ORDERS_SQL,
    "normalize_sales": NORMALIZE_SALES_SQL,
    "build_warehouse": BUILD_WAREHOUSE_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_ship_mode": DIM_SHIP_MODE_SQL,
    "dim_date": DIM_DATE_SQL,
    "rollup_year_month": ROLLUP_YEAR_MONTH_SQL,
    "sales_by_quarter": SALES_BY_QUARTER_SQL,
    "cube_region_segment": CUBE_REGION_SEGMENT_SQL,
    "sales_by_geography": SALES_BY_GEOGRAPHY_SQL,
    "sales_by_subcategory": SALES_BY_SUBCATEGORY_SQL,
    "rank_category_by_year": RANK_CATEGORY_BY_YEAR_SQL,
    "dense_rank_category_by_segment": DENSE_RANK_CATEGORY_BY_SEGMENT_SQL,
    "top_categories_per_segment": TOP_CATEGORIES_PER_SEGMENT_SQL,
    "month_over_month": MONTH_OVER_MONTH_SQL,
    "largest_monthly_change": LARGEST_MONTHLY_CHANGE_SQL,
    "running_total_by_year": RUNNING_TOTAL_BY_YEAR_SQL,
    "sales_by_segment": SALES_BY_SEGMENT_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
    "customer_lifetime_summary": CUSTOMER_LIFETIME_SUMMARY_SQL,
    "repeat_purchase_rate_by_year": REPEAT_PURCHASE_RATE_BY_YEAR_SQL,
    "weekday_sales_profile": WEEKDAY_SALES_PROFILE_SQL,
    "sales_by_ship_month": SALES_BY_SHIP_MONTH_SQL,
    "state_rank_within_region": STATE_RANK_WITHIN_REGION_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "year_over_year_by_category": YEAR_OVER_YEAR_BY_CATEGORY_SQL,
    "sales_pivot_category_by_year": SALES_PIVOT_CATEGORY_BY_YEAR_SQL,
    "order_value_by_segment_month": ORDER_VALUE_BY_SEGMENT_MONTH_SQL,
    "dormant_customers": DORMANT_CUSTOMERS_SQL,
    "monthly_cohort_retention": MONTHLY_COHORT_RETENTION_SQL,
    "new_vs_returning_sales": NEW_VS_RETURNING_SALES_SQL,
    "rolling_three_month_sales": ROLLING_THREE_MONTH_SALES_SQL,
    "product_pareto_abc": PRODUCT_PARETO_ABC_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "sales_anomaly_months": SALES_ANOMALY_MONTHS_SQL,
}

SALES_BY_SHIP_MODE_SQL = _with(
    f"""
SELECT sm.ship_mode, count(DISTINCT f.dd_order_id) AS orders, count(*) AS items, {_S} AS total_sales,
       CASE WHEN sum(sum(f.sales)) OVER () <> 0
            THEN CAST(sum(f.sales) AS DOUBLE) / CAST(sum(sum(f.sales)) OVER () AS DOUBLE) END AS sales_share
FROM f LEFT JOIN dim_ship_mode sm USING (ship_mode_sk)
GROUP BY sm.ship_mode
"""
)

STAR_REPORT_SQL["sales_by_ship_mode"] = SALES_BY_SHIP_MODE_SQL

# The fact and item tables without their ids, which carry no meaning beyond
# being unique; the ids themselves are checked for uniqueness separately.
FACT_SALES_WITHOUT_ID_SQL = _with(
    "SELECT customer_sk, product_sk, order_date_sk, ship_date_sk, ship_mode_sk, dd_order_id, sales FROM fact_sales"
)
ORDER_ITEMS_WITHOUT_ID_SQL = _with(
    "SELECT order_key, product_key, quantity, unit_price, line_total FROM order_items"
)
