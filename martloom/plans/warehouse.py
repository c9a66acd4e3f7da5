"""Star schema: four dimensions and the sales fact, rebuilt from the
operational tables and published as one version.

Surrogate keys restart at 1 on every rebuild, in business-key order.  Date
keys are computed (``yyyymmdd``) rather than looked up, so the fact never
joins the calendar.  Dimension lookups are resolved on the order headers
(one row per order) before the items are touched, so the item-sized join is
a single equi-join on ``order_key`` plus a product lookup.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.dates import date_key, is_weekend, iso_weekday
from martloom.operators.keys import assign_dense_keys
from martloom.operators.quality import assert_no_violations, counts_of, rule_violations
from martloom.plans.normalize import OperationalTables
from martloom.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SHIP_MODE,
    FACT_SALES,
    STAR_RULES,
)
from martloom.sources.tables import VersionedTables

STAR_TABLES = ["dim_customer", "dim_product", "dim_date", "dim_ship_mode", "fact_sales"]


def dim_ship_mode(orders: DataFrame) -> DataFrame:
    """Distinct non-NULL ship modes of the orders (already trimmed, blank as
    NULL); case matters."""
    modes = orders.where(F.col("ship_mode").isNotNull()).select("ship_mode").distinct()
    return assign_dense_keys(modes, ["ship_mode"], "ship_mode_sk").select(*DIM_SHIP_MODE)


def dim_customer(customers: DataFrame, keys_dense_by_id: bool = False) -> DataFrame:
    """Every customer, with or without orders, under a fresh key numbered in
    id order (the operational key itself when that is already so)."""
    if keys_dense_by_id:
        return customers.withColumnRenamed("customer_key", "customer_sk").select(*DIM_CUSTOMER)
    return assign_dense_keys(customers.drop("customer_key"), ["customer_id"], "customer_sk").select(*DIM_CUSTOMER)


def dim_product(products: DataFrame, keys_dense_by_id: bool = False) -> DataFrame:
    if keys_dense_by_id:
        return products.withColumnRenamed("product_key", "product_sk").select(*DIM_PRODUCT)
    return assign_dense_keys(products.drop("product_key"), ["product_id"], "product_sk").select(*DIM_PRODUCT)


def date_bounds(orders: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest of all non-NULL order and ship dates (one row)."""
    row = orders.agg(
        F.least(F.min("order_date"), F.min("ship_date")).alias("lo"),
        F.greatest(F.max("order_date"), F.max("ship_date")).alias("hi"),
    ).first()
    return (row.lo, row.hi) if row else (None, None)


def calendar(spark: SparkSession, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """Gap-free calendar from ``lo`` to ``hi`` inclusive; empty without
    bounds.  Days are generated by ``spark.range``, so a long span is spread
    over many tasks instead of exploding in one."""
    if lo is None or hi is None:
        days = spark.range(0).select(F.lit(None).cast("date").alias("full_date"))
    else:
        n = (hi - lo).days + 1
        days = spark.range(n).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_sk"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        iso_weekday(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    ).select(*DIM_DATE)


def dim_date(orders: DataFrame) -> DataFrame:
    lo, hi = date_bounds(orders)
    return calendar(orders.sparkSession, lo, hi)


def fact_sales(
    oltp: OperationalTables,
    customers_dim: DataFrame,
    products_dim: DataFrame,
    ship_modes: DataFrame,
) -> DataFrame:
    """One fact per order item (repeats stay repeated).

    When the operational keys already number customers and products in id
    order, they are the dimension keys and the id lookups are skipped."""
    if oltp.keys_dense_by_id:
        cust_sk = oltp.customers.select("customer_key", F.col("customer_key").alias("customer_sk"))
        prod_sk = oltp.products.select("product_key", F.col("product_key").alias("product_sk"))
    else:
        cust_sk = oltp.customers.select("customer_key", "customer_id").join(
            customers_dim.select("customer_id", "customer_sk"), "customer_id"
        )
        prod_sk = oltp.products.select("product_key", "product_id").join(
            products_dim.select("product_id", "product_sk"), "product_id"
        )
    headers = oltp.orders.select(
        "order_key",
        "customer_key",
        F.col("order_id").alias("dd_order_id"),
        date_key("order_date").alias("order_date_sk"),
        date_key("ship_date").alias("ship_date_sk"),
        "ship_mode",
    ).join(ship_modes, "ship_mode", "left")
    items = oltp.order_items.select("item_key", "order_key", "product_key", "line_total")
    if oltp.keys_dense_by_id:
        facts = items.join(headers, "order_key").select(
            "*", F.col("customer_key").alias("customer_sk"), F.col("product_key").alias("product_sk")
        )
    else:
        headers = headers.join(cust_sk.select("customer_key", "customer_sk"), "customer_key")
        facts = items.join(headers, "order_key").join(prod_sk.select("product_key", "product_sk"), "product_key")
    return facts.select(
        F.col("item_key").alias("fact_id"),
        "customer_sk",
        "product_sk",
        "order_date_sk",
        "ship_date_sk",
        "ship_mode_sk",
        "dd_order_id",
        F.col("line_total").alias("sales"),
    ).select(*FACT_SALES)


@dataclass
class Star:
    """A published star: read-only handles on its five tables."""

    store: VersionedTables
    version: str

    def table(self, name: str) -> DataFrame:
        return self.store.read(name, self.version)

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_sales")

    @property
    def customers(self) -> DataFrame:
        return self.table("dim_customer")

    @property
    def products(self) -> DataFrame:
        return self.table("dim_product")

    @property
    def dates(self) -> DataFrame:
        return self.table("dim_date")

    @property
    def ship_modes(self) -> DataFrame:
        return self.table("dim_ship_mode")

    def counts(self) -> DataFrame:
        return self.store.counts(self.version)


def build_star(
    oltp: OperationalTables, store: VersionedTables, tag: str | None = None, beside: Mapping[str, DataFrame] | None = None
) -> Star:
    """Rebuild all five star tables as one new version, check them, publish.

    Dimensions are written first and read back, so their keys are fixed
    before the fact is built from them.  Not-null, unique and the fact's five
    foreign keys are checked before publishing; any violation rejects the
    whole refresh and readers keep the previous star.  ``beside`` holds further
    tables to be kept with the version.
    """
    spark = oltp.orders.sparkSession
    version = store.write(
        {
            "dim_ship_mode": dim_ship_mode(oltp.orders),
            "dim_customer": dim_customer(oltp.customers, oltp.keys_dense_by_id),
            "dim_product": dim_product(oltp.products, oltp.keys_dense_by_id),
            "dim_date": dim_date(oltp.orders),
            **(beside or {}),
        }
    )
    dims = {n: spark.read.parquet(store.path(n, version)) for n in ["dim_ship_mode", "dim_customer", "dim_product", "dim_date"]}
    store.write(
        {"fact_sales": fact_sales(oltp, dims["dim_customer"], dims["dim_product"], dims["dim_ship_mode"])},
        version,
    )
    tables = {n: spark.read.parquet(store.path(n, version)) for n in STAR_TABLES}
    counts = counts_of(assert_no_violations(rule_violations(tables, STAR_RULES)))
    store.publish(version, counts, tag)
    return Star(store, version)
