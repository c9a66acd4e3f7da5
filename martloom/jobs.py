"""Runnable jobs: each takes a ``SparkSession`` and a data folder holding
the input tables as ``<name>.parquet`` and returns a result DataFrame.

Reports over the star read the warehouse published for the folder
(:func:`martloom.plans.load.warehouse_for`), which is rebuilt when new lines were
staged; :func:`build_warehouse` and :func:`normalize_sales` always run a fresh load.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.plans import analytics as A
from martloom.plans import basket as B
from martloom.plans import estimates as E
from martloom.plans import extracts as X
from martloom.plans import history as H
from martloom.plans import incremental as I
from martloom.plans import masters as M
from martloom.plans import outlook as O
from martloom.plans import repeats as R
from martloom.operators.projections import report_order
from martloom.plans import staging_reports as S
from martloom.sources import drops as D
from martloom.sources import landing as L
from martloom.sources.staging import StagingArea
from martloom.streaming import staged as ST
from martloom.plans.daily import daily_star, monthly_sales_report
from martloom.plans.load import (
    OPERATIONAL_TABLES,
    files_digest,
    load_operational,
    read_table,
    warehouse_for,
)
from martloom.plans.refresh import deliver, star_for
from martloom.plans.warehouse import STAR_TABLES
from martloom.schema import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SHIP_MODE,
    FACT_SALES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SOURCE_COLUMNS,
    STAGED_SCHEMA,
)
from martloom.session import materialize, new_work_dir, state_dir
from martloom.sources.tables import VersionedTables


def _star(spark: SparkSession, folder: str):
    return star_for(spark, folder)


def _built_star(spark: SparkSession, folder: str):
    """The star with keys numbered in id order, as only a whole build gives them."""
    return warehouse_for(spark, folder).star


def _oltp(spark: SparkSession, folder: str):
    return warehouse_for(spark, folder).oltp


# -- loads -------------------------------------------------------------------


def normalize_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh operational load of all staged lines; row count per table."""
    staged = read_table(spark, folder, "sales_raw")
    store = VersionedTables(spark, new_work_dir(spark, "oltp"))
    load_operational(staged, store)
    return store.counts().where(F.col("table_name").isin(OPERATIONAL_TABLES))


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh rebuild of the operational tables and the star; row count per
    star table.  It replaces the published star that all reports read."""
    return warehouse_for(spark, folder, rebuild=True).star.counts().where(F.col("table_name").isin(STAR_TABLES))


def normalize_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers from all staged lines: one row per cleaned id, per-column surviving attributes, dense keys."""
    return _oltp(spark, folder).customers.select(*CUSTOMERS)


def normalize_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products from all staged lines: one row per cleaned id, surviving attributes, dense keys."""
    return _oltp(spark, folder).products.select(*PRODUCTS)


def normalize_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One order header per trimmed order id, from lines with an id, an order date and a known customer."""
    return _oltp(spark, folder).orders.select(*ORDERS)


def normalize_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """One item per staged line whose order and product exist; quantity 1, the line amount as price."""
    return _oltp(spark, folder).order_items.select(*ORDER_ITEMS)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: every loaded customer under a key numbered in id order."""
    return _built_star(spark, folder).customers.select(*DIM_CUSTOMER)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: every loaded product under a key numbered in id order."""
    return _built_star(spark, folder).products.select(*DIM_PRODUCT)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free calendar over all order and ship dates of the loaded orders."""
    return _built_star(spark, folder).dates.select(*DIM_DATE)


def dim_ship_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-blank ship modes of the loaded orders, keyed in code-point order."""
    return _built_star(spark, folder).ship_modes.select(*DIM_SHIP_MODE)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact: one row per order item with dimension keys, date keys, order id and amount."""
    return _built_star(spark, folder).fact.select(*FACT_SALES)


# -- star reports ------------------------------------------------------------


def rollup_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by order year and month with year subtotals and a grand total."""
    return report_order(A.rollup_year_month(_star(spark, folder)), ["year", "month"])


def cube_region_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by customer region and segment, by each alone and overall."""
    return report_order(A.cube_region_segment(_star(spark, folder)), ["region", "segment"])


def rank_category_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Categories ranked by sales within each order year; ties share a rank and leave a gap."""
    return report_order(A.rank_category_by_year(_star(spark, folder)), ["year", "sales_rank", "category"])


def dense_rank_category_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Categories ranked by sales within each customer segment; ties leave no gap."""
    return report_order(A.dense_rank_category_by_segment(_star(spark, folder)), ["segment", "sales_dense_rank", "category"])


def month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales with the previous month that had sales and the change."""
    return report_order(A.month_over_month(_star(spark, folder)), ["year", "month"])


def top_categories_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    """The top three categories per segment by dense sales rank, ties included."""
    return A.top_categories_per_segment(_star(spark, folder))


def customer_sales_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sales held by the top 1%, 5%, 10% and 20% of customers."""
    return A.customer_sales_concentration(_star(spark, folder))


def refresh_star_with_new_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the star up to date with the lines staged in the last 30 days, working out again
    only the orders they touch; returns the order months whose facts or sales changed."""
    staged = _staged(spark, folder)
    latest = staged.agg(F.max("loaded_at")).first()[0]
    is_old = F.col("loaded_at") <= F.lit(str((latest or datetime.max) - timedelta(days=30))).cast("timestamp_ntz")
    return A.changed_months(*deliver(spark, folder, staged.where(is_old), staged.where(~is_old)))


def sales_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by order year, quarter and month with quarter, year and grand subtotals."""
    return A.sales_by_quarter(_star(spark, folder))


def sales_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by customer region, state and city with subtotals."""
    return A.sales_by_geography(_star(spark, folder))


def sales_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by product category and sub-category with subtotals."""
    return A.sales_by_subcategory(_star(spark, folder))


def sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Segments by sales, with their share and position."""
    return A.sales_by_segment(_star(spark, folder))


def largest_monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    """The months with the largest rise and the largest fall against the previous month with sales."""
    return A.largest_monthly_change(_star(spark, folder))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: orders, items, sales, first and last order dates and average order value."""
    return A.customer_lifetime_summary(_star(spark, folder))


def product_pareto_abc(spark: SparkSession, folder: str) -> DataFrame:
    """ABC classes of products by cumulative share of sales."""
    return A.product_pareto_abc(_star(spark, folder))


def year_over_year_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per order year and category against the category's previous year."""
    return A.year_over_year_by_category(_star(spark, folder))


def running_total_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales with the year-to-date running total."""
    return A.running_total_by_year(_star(spark, folder))


def rolling_three_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per calendar month (gaps as zero) with the three-month rolling sum."""
    return A.rolling_three_month_sales(_star(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-selling products per category, ties included."""
    return A.top_products_per_category(_star(spark, folder))


def state_rank_within_region(spark: SparkSession, folder: str) -> DataFrame:
    """States ranked by sales within their region, with their share of it."""
    return A.state_rank_within_region(_star(spark, folder))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each first-order month cohort ordering again in later months."""
    return A.monthly_cohort_retention(_star(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1 to 5 by standing."""
    return A.rfm_scores(_star(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders have one, two, three ... items, with their sales."""
    return A.basket_size_distribution(_star(spark, folder))


def new_vs_returning_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales split between first-time and returning customers."""
    return A.new_vs_returning_sales(_star(spark, folder))


def weekday_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, orders and items by ISO weekday of the order date."""
    return A.weekday_sales_profile(_star(spark, folder))


def sales_pivot_category_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order year, one sales column per main category."""
    return A.sales_pivot_category_by_year(_star(spark, folder))


def dormant_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with no order in the last 365 days of the data, with their past value."""
    return A.dormant_customers(_star(spark, folder))


def order_value_by_segment_month(spark: SparkSession, folder: str) -> DataFrame:
    """Average order value and order count per segment and order month."""
    return A.order_value_by_segment_month(_star(spark, folder))


def repeat_purchase_rate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per order year, the share of buying customers with more than one order."""
    return A.repeat_purchase_rate_by_year(_star(spark, folder))


def sales_anomaly_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months more than two standard deviations from the same calendar month in other years."""
    return A.sales_anomaly_months(_star(spark, folder))


def sales_by_ship_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by ship year and month; facts without a ship date form their own group."""
    return A.sales_by_ship_month(_star(spark, folder))


# -- staged-line profiles ------------------------------------------------------


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_raw")


def staging_null_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source column: NULL, blank and space-padded values among the staged lines."""
    return S.staging_null_report(_staged(spark, folder))


def customer_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose lines disagree on an attribute, with the surviving value."""
    return S.customer_attribute_conflicts(_staged(spark, folder))


def product_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose lines disagree on name, category or sub-category."""
    return S.product_attribute_conflicts(_staged(spark, folder))


def order_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose lines disagree on dates, ship mode or customer."""
    return S.order_attribute_conflicts(_staged(spark, folder))


def repeated_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines that occur more than once, in one batch or across batches."""
    return S.repeated_staged_rows(_staged(spark, folder))


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per load batch: lines that arrived more than two weeks after their order date."""
    return S.late_row_report(_staged(spark, folder))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged line's outcome: loaded as an item or the first reason it was dropped."""
    return S.load_reconciliation(_staged(spark, folder), _oltp(spark, folder).orders)


def ship_lead_time_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment per ship mode over the loaded orders."""
    orders = _oltp(spark, folder).orders.where(F.col("ship_mode").isNotNull() & F.col("ship_date").isNotNull())
    days = F.datediff("ship_date", "order_date")
    return orders.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(days).cast("double").alias("avg_days"),
        F.min(days).cast("int").alias("min_days"),
        F.max(days).cast("int").alias("max_days"),
        F.count_if(days < 0).alias("early_ships"),
    )


def ship_mode_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each ship mode in each customer region's orders."""
    from pyspark.sql import Window

    oltp = _oltp(spark, folder)
    per = oltp.orders.groupBy("customer_key", "ship_mode").agg(F.count(F.lit(1)).alias("_n"))
    mix = per.join(oltp.customers.select("customer_key", "region"), "customer_key").groupBy("region", "ship_mode").agg(
        F.sum("_n").cast("long").alias("orders")
    )
    region_total = F.sum("orders").over(Window.partitionBy("region"))
    return mix.select("region", "ship_mode", "orders", (F.col("orders") / region_total).cast("double").alias("order_share"))


# -- masters -------------------------------------------------------------------


def _master_store(spark: SparkSession, folder: str, *names: str) -> VersionedTables:
    """Where versions of these masters are kept; a replaced input master starts anew."""
    return VersionedTables(spark, state_dir(spark, names[0], folder.rstrip("/"), *[files_digest(spark, folder, n) for n in names]))


def _current(store: VersionedTables, folder: str, name: str) -> DataFrame:
    """The master as the last run left it, or the input table before the first."""
    version = store.latest()
    return store.read(name, version) if version else read_table(store.spark, folder, name)


def _current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The one customer master, brought up to date with the staged lines if it isn't yet."""
    store, tag = _master_store(spark, folder, "customer_master"), files_digest(spark, folder, "sales_raw")
    version = store.version_for(tag)
    if version is None:
        out = M.upsert_customer_master(_current(store, folder, "customer_master"), _staged(spark, folder), F.localtimestamp())
        version = store.write({"customer_master": out})
        M.publish_masters(store, version, ["customer_master"], tag)
    return store.read("customer_master", version)


def upsert_customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """Merge cleaned staged customers into the customer master: known ids keep their key and take the new attributes, new ids get keys after the largest; written as a new version."""
    return _current_customers(spark, folder).select(*CUSTOMERS)


def upsert_product_master(spark: SparkSession, folder: str) -> DataFrame:
    """Merge cleaned staged products into the product master, as for customers."""
    store = _master_store(spark, folder, "product_master")
    out = M.upsert_product_master(_current(store, folder, "product_master"), _staged(spark, folder), F.localtimestamp())
    version = store.write({"product_master": out})
    M.publish_masters(store, version, ["product_master"])
    return store.read("product_master", version).select(*PRODUCTS)


def insert_new_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Add staged orders the order master lacks, keyed after its largest key; existing orders never change."""
    from concurrent.futures import ThreadPoolExecutor

    from martloom.plans.normalize import order_candidates, order_pairs

    staged = _staged(spark, folder)
    store = _master_store(spark, folder, "order_master", "customer_master")
    # The customer upsert and the order-candidate reduction only read the
    # staged lines, so they run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(_current_customers, spark, folder)
        pairs = materialize(order_pairs(order_candidates(staged)), "order-pairs")
        customers = customers.result()
    orders = M.insert_new_orders(_current(store, folder, "order_master"), customers, staged, F.localtimestamp(), pairs)
    version = store.write({"order_master": orders})
    M.publish_masters(store, version, ["order_master"])
    return store.read("order_master", version).select(*ORDERS)


def master_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the master tables' not-null, unique and foreign-key rules."""
    return M.master_constraint_check(
        read_table(spark, folder, "customer_master"),
        read_table(spark, folder, "product_master"),
        read_table(spark, folder, "order_master"),
    )


def master_foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose customer key has no row in the customer master."""
    return M.master_foreign_key_orphans(read_table(spark, folder, "order_master"), read_table(spark, folder, "customer_master"))


def delete_orders_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Deletes the requested orders and their items from the operational
    tables (published as a new version) and returns what was deleted."""
    wh = warehouse_for(spark, folder)
    oltp = wh.oltp
    result = M.delete_orders(oltp.orders, oltp.order_items, read_table(spark, folder, "order_deletions"))
    store = VersionedTables(spark, new_work_dir(spark, "oltp_after_deletes"))
    version = store.write(
        {
            "deleted_orders": result.deleted,
            "orders": result.orders,
            "order_items": result.order_items,
            "unmatched_requests": result.unmatched,
        }
    )
    counts = {n: spark.read.parquet(store.path(n, version)).count() for n in ["deleted_orders", "orders", "order_items", "unmatched_requests"]}
    store.publish(version, counts)
    return spark.read.parquet(store.path("deleted_orders", version))


# -- history, extracts and the daily run -----------------------------------------


def _kept(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    """A table made from the staged lines: the published one, or a new version if lines were staged since."""
    store, tag = VersionedTables(spark, state_dir(spark, name, folder.rstrip("/"))), files_digest(spark, folder, "sales_raw")
    version = store.version_for(tag)
    if version is None:
        version = store.write(build())
        store.publish(version, {name: store.read(name, version).count()}, tag)
    return store.read(name, version)


def undo_restaged_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Find batches whose lines were all staged before under an earlier batch id, and write the
    staging table without them (``staging``, beside the returned list)."""

    def clean() -> dict[str, DataFrame]:
        staged = _staged(spark, folder)
        removed = materialize(R.repeated_batches(staged), "repeated-batches")
        return {"repeated_batches": removed, "staging": R.without_batches(staged, removed)}

    return _kept(spark, folder, "repeated_batches", clean)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every customer's attributes over the loads, each with the time it was valid."""
    return _kept(spark, folder, "customer_history", lambda: {"customer_history": H.customer_history(_staged(spark, folder))})


def sales_by_region_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by the region where customers were when they ordered, beside those by their present region;
    the facts' customer versions are written as ``fact_versions``."""
    star, history = _star(spark, folder), customer_history(spark, folder)

    def versions() -> dict[str, DataFrame]:
        by_day = materialize(H.versions_by_day(star, history), "versions-by-day")
        facts = star.fact.join(by_day.select("customer_sk", "order_date_sk", "customer_id", "version"), ["customer_sk", "order_date_sk"])
        return {"versions_by_day": by_day, "fact_versions": facts}

    return H.sales_by_region_at_order(_kept(spark, folder, "versions_by_day", versions), history)


def publish_dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The star as one flat sales table, published as a table of its own."""
    return _kept(spark, folder, "dashboard_extract", lambda: {"dashboard_extract": X.dashboard_extract(_star(spark, folder))})


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Orders placed but not yet shipped on each calendar day, with their value."""
    return X.open_order_backlog(_star(spark, folder))


def _loaded_until(spark: SparkSession, folder: str):
    """The date of the latest load; with nothing staged, today, which then changes nothing."""
    return _staged(spark, folder).agg(F.coalesce(F.to_date(F.max("loaded_at")), F.current_date())).first()[0]


def customer_reorder_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each customer is to order in the next 30 days, with a back-test on the last 30."""
    return O.reorder_propensity(_star(spark, folder), _loaded_until(spark, folder))


def product_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly demand per product over its complete months, and how much it varies."""
    return O.product_demand_profile(_star(spark, folder), _loaded_until(spark, folder).replace(day=1))


def plan_product_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock per product that suffices for the next 30 days nine times in ten, with a back-test on the last 30."""
    return O.plan_stock(_star(spark, folder), _loaded_until(spark, folder))


def run_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run: stage the landing folder, leave out repeated batches and deleted orders, publish
    the star, and report monthly sales from it."""
    files = read_table(spark, folder, "landing_files")
    area = _landing_area(spark, folder)
    L.stage_landing_files(area, files, F.localtimestamp())
    # A landed file's lines count as loaded when it landed.
    landed = area.lines.read().join(files.select(F.col("path").alias("source_name"), "landed_at"), "source_name")
    landed = landed.withColumn("loaded_at", F.col("landed_at").cast("timestamp_ntz")).select(*STAGED_SCHEMA.fieldNames())
    lines = _staged(spark, folder).select(*STAGED_SCHEMA.fieldNames()).unionByName(landed)
    tag = " ".join(files_digest(spark, folder, n) for n in ("sales_raw", "landing_files", "order_deletions"))
    star = daily_star(spark, lines, read_table(spark, folder, "order_deletions"), state_dir(spark, "daily", folder.rstrip("/")), tag)
    return monthly_sales_report(star)


# -- estimates -----------------------------------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct buying customers per order month."""
    return E.approx_distinct_customers_by_month(_staged(spark, folder))


def approx_sales_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of line amounts per category."""
    return E.approx_sales_quantiles_by_category(_star(spark, folder))


def approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding a large share of the staged lines."""
    return E.top_customers_by_lines(_staged(spark, folder))


def sampled_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Regional sales estimated from a 10% Bernoulli sample, with a 95% interval."""
    return E.sampled_sales_by_region(_staged(spark, folder))


def category_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares slope and intercept of each category's monthly sales."""
    return E.category_sales_trend(_star(spark, folder))


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Three-month sales forecast per category (log-linear trend, monthly seasonality)."""
    loaded = read_table(spark, folder, "sales_raw").agg(F.to_date(F.max("loaded_at"))).first()[0]
    return E.monthly_sales_forecast(_star(spark, folder), loaded=loaded)


def category_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Orders containing each pair of sub-categories, with support and lift."""
    return B.category_pair_affinity(_star(spark, folder))


def replay_batches_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged batches in batch order, each once, with their items; returns the resulting orders.
    Batches loaded by an earlier run are skipped."""
    loader = I.IncrementalLoader(spark, state_dir(spark, "replay", folder.rstrip("/")))
    staged = _staged(spark, folder)
    if not loader.load(staged) and loader.store.latest() is None:
        return I.replay_orders(staged)  # nothing staged: no orders
    customers = loader.table("customers").select("customer_key", "customer_id")
    return loader.table("orders").join(customers, "customer_key").select(
        "order_key", "order_id", "customer_id", "order_date", "ship_date", "ship_mode", "first_batch_id"
    )


# -- drops ---------------------------------------------------------------------

_CSV_OUT = ["file_name", "record_no", *SOURCE_COLUMNS]
_ZIP_OUT = ["archive_name", "member_name", "record_no", *SOURCE_COLUMNS]


def ingest_csv_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CSV drops, stage accepted files as new batches after the
    existing staged lines, quarantine rejected ones, report on each (with its
    dates that could not be parsed); returns the staged records of accepted files."""
    drops = read_table(spark, folder, "csv_drops")
    accepted, rejected = D.parse_csv_drops(drops)
    area = StagingArea(spark, state_dir(spark, "ingest_csv", folder), _staged(spark, folder))
    report = D.staging_report(accepted, rejected, drops, "file_name")
    area.stage(accepted, rejected, drops.select("file_name", "arrived_at"), "file_name", F.localtimestamp(), report)
    return area.lines.read().select(F.col("source_name").alias("file_name"), "record_no", *SOURCE_COLUMNS)


def ingest_zip_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Open the ZIP drops, parse each archive's chosen CSV member, stage accepted archives once each; returns their records."""
    drops = read_table(spark, folder, "zip_drops")
    accepted, rejected = D.parse_zip_drops(drops)
    area = StagingArea(spark, state_dir(spark, "ingest_zip", folder), _staged(spark, folder))
    area.stage(accepted, rejected, drops.select("archive_name", "arrived_at"), "archive_name", F.localtimestamp())
    return area.lines.read().select(
        F.col("source_name").alias("archive_name"), F.col("source_member").alias("member_name"), "record_no", *SOURCE_COLUMNS
    )


def _landing_area(spark: SparkSession, folder: str) -> StagingArea:
    """The staging table of the landing folder, after the lines staged already."""
    return StagingArea(spark, state_dir(spark, "landing", folder.rstrip("/")), _staged(spark, folder))


def load_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every sound file of the landing folder once, as a batch of its own, quarantine
    faulty ones with the reason, and report on each.  Only files not seen before are read."""
    files = read_table(spark, folder, "landing_files")
    area = _landing_area(spark, folder)
    L.stage_landing_files(area, files, F.localtimestamp())
    return area.report_on(files, "path").select("path", "outcome", "record_count", "unparsed_dates", "sales_sum")


def unparsed_dates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw file and date column: values that could not be parsed as dates."""
    return D.unparsed_dates(D.tokenize_csv_drops(read_table(spark, folder, "csv_drops")))


def stage_and_normalize_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Stage accepted CSV drops as new batches next to the staged lines, then
    reload the operational tables from the whole staging table."""
    drops = read_table(spark, folder, "csv_drops")
    accepted, rejected = D.parse_csv_drops(drops)
    area = StagingArea(spark, state_dir(spark, "stage_and_normalize", folder), _staged(spark, folder))
    area.stage(accepted, rejected, drops.select("file_name", "arrived_at"), "file_name", F.localtimestamp())
    staged = area.staged()
    store = VersionedTables(spark, new_work_dir(spark, "oltp"))
    load_operational(staged, store)
    staging_count = staged.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("staging").alias("table_name"), "row_count")
    return staging_count.unionByName(store.counts())


# -- streams -------------------------------------------------------------------


# Files per micro-batch: bounds the work of one trigger on a large backlog.
_FILES_PER_TRIGGER = 1000


def _table_stream_path(folder: str, name: str) -> str:
    # A glob, so the table may be one Parquet file or a folder of them; new
    # files landing there are picked up by the next trigger.
    return f"{folder.rstrip('/')}/{name}.parquet*"


def _sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    return ST.stream_files(spark, _table_stream_path(folder, "sales_raw"), STAGED_SCHEMA, max_files=_FILES_PER_TRIGGER)


def stream_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed staged lines kept as monthly line counts and sales in Spark's state store; late lines update their own month."""
    store = ST.stream_monthly_sales(_sales_stream(spark, folder), state_dir(spark, "stream_monthly", folder))
    return store.read_or_empty(
        "monthly_sales", "year int, month int, line_count bigint, total_sales decimal(24,2)"
    )


def stream_daily_sales_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed daily sales, lines more than 30 days late counted apart and kept in a side table."""
    store, _ = ST.stream_daily_sales_with_lateness(_sales_stream(spark, folder), state_dir(spark, "stream_daily", folder))
    return store.read_or_empty(
        "daily_sales",
        "order_date date, on_time_lines bigint, on_time_sales decimal(24,2), late_lines bigint, late_sales decimal(24,2)",
    )


def stream_dedup_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct staged line passed on once, with the batch of its earliest copy."""
    passed = ST.stream_dedup_staged_rows(_sales_stream(spark, folder), state_dir(spark, "stream_dedup", folder))
    return passed.read().select(*ST.DEDUP_OUTPUT)


def stream_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table maintained from streamed lines; keys never change once given."""
    store = ST.stream_customer_upsert(_sales_stream(spark, folder), state_dir(spark, "stream_customers", folder))
    schema = ", ".join(f"{c} {'bigint' if c == 'customer_key' else 'string'}" for c in CUSTOMERS)
    return store.read_or_empty("customers", schema).select(*CUSTOMERS)


def stream_new_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders inserted from the first batch with a valid line for them; never changed afterwards."""
    return ST.stream_new_orders(_sales_stream(spark, folder), state_dir(spark, "stream_orders", folder)).read().select(*ST.NEW_ORDER_OUTPUT)


def stream_ingest_csv_drops(spark: SparkSession, folder: str) -> DataFrame:
    """CSV drops staged as they arrive, each accepted file once, surviving restarts."""
    schema = read_table(spark, folder, "csv_drops").schema
    stream = ST.stream_files(spark, _table_stream_path(folder, "csv_drops"), schema, max_files=_FILES_PER_TRIGGER)
    area = ST.stream_ingest_drops(stream, state_dir(spark, "stream_csv", folder), "csv", F.localtimestamp(), _staged(spark, folder))
    return area.lines.read().select(F.col("source_name").alias("file_name"), "record_no", *SOURCE_COLUMNS)


def stream_ingest_zip_drops(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP drops staged as they arrive, each accepted archive once."""
    schema = read_table(spark, folder, "zip_drops").schema
    stream = ST.stream_files(spark, _table_stream_path(folder, "zip_drops"), schema, max_files=_FILES_PER_TRIGGER)
    area = ST.stream_ingest_drops(stream, state_dir(spark, "stream_zip", folder), "zip", F.localtimestamp(), _staged(spark, folder))
    return area.lines.read().select(
        F.col("source_name").alias("archive_name"),
        F.col("source_member").alias("member_name"),
        "record_no",
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "sales",
    )


def sales_by_ship_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and lines per ship mode."""
    return A.sales_by_ship_mode(_star(spark, folder))


def stream_operational_load(spark: SparkSession, folder: str) -> DataFrame:
    """Operational tables kept current from streamed staged batches, each
    batch's items added once; row count per table after catching up."""
    loader = ST.stream_operational_load(_sales_stream(spark, folder), state_dir(spark, "stream_oltp", folder))
    if loader.store.latest() is None:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    heads = loader.store.counts().where(F.col("table_name").isin("customers", "products", "orders"))
    items = loader.order_items().agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("order_items").alias("table_name"), "row_count"
    )
    return heads.unionByName(items)
