"""The daily run: staged lines and landed files -> operational tables without repeats and
deleted orders -> the published star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.dates import key_month, key_year
from martloom.plans.load import OPERATIONAL_TABLES, load_operational
from martloom.plans.masters import delete_orders
from martloom.plans.normalize import OperationalTables
from martloom.plans.repeats import repeated_batches, without_batches
from martloom.plans.warehouse import Star, build_star
from martloom.schema import MONEY_SUM
from martloom.session import materialize, new_work_dir
from martloom.sources.tables import VersionedTables


def daily_star(spark: SparkSession, lines: DataFrame, deletions: DataFrame, root: str, tag: str) -> Star:
    """The star of the staged ``lines`` without repeated batches and without the orders named in
    ``deletions``, published under ``root``; ``tag`` names the input, which is loaded once.

    The operational tables are published first.  All lines are loaded anew in each run, so a
    deleted order stays deleted as long as its request is there."""
    stars, tables = VersionedTables(spark, f"{root}/star"), VersionedTables(spark, f"{root}/oltp")
    if version := stars.version_for(tag):
        return Star(stars, version)
    removed = materialize(repeated_batches(lines), "repeated-batches")
    loaded = load_operational(without_batches(lines, removed), VersionedTables(spark, new_work_dir(spark, "oltp")))
    left = delete_orders(loaded.orders, loaded.order_items, deletions)
    version = tables.write(
        {"customers": loaded.customers, "products": loaded.products, "orders": left.orders, "order_items": left.order_items,
         "deleted_orders": left.deleted, "removed_batches": removed}
    )
    kept = {n: tables.read(n, version) for n in OPERATIONAL_TABLES}
    tables.publish(version, {n: df.count() for n, df in kept.items()}, tag)
    return build_star(OperationalTables(**kept, keys_dense_by_id=True), stars, tag)


def monthly_sales_report(star: Star) -> DataFrame:
    """Lines, orders and sales per order month, customer region and product category.  An order has one
    customer, so its orders are counted from one row per order and category."""
    products = star.fact.join(star.products.select("product_sk", "category"), "product_sk")
    per_order = products.groupBy("order_date_sk", "customer_sk", "category", "dd_order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"))
    placed = per_order.join(star.customers.select("customer_sk", "region"), "customer_sk")
    return placed.groupBy(key_year("order_date_sk").alias("year"), key_month("order_date_sk").alias("month"), "region", "category").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"), F.sum("sales").cast(MONEY_SUM).alias("total_sales")
    )
