"""Whole loads: staged lines -> operational tables -> star, each layer
written as one checked, published version.

Every analytical job reads the published Parquet tables, not the lineage
that produced them, so a report costs a scan of the columns it needs.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.operators.projections import with_defaults
from martloom.operators.quality import assert_no_violations, counts_of, rule_violations
from martloom.plans.normalize import (
    OperationalTables,
    normalize_customers,
    normalize_order_items,
    normalize_orders,
    normalize_products,
    order_candidates,
    order_pairs,
)
from martloom.plans.warehouse import Star, build_star
from martloom.schema import OPERATIONAL_RULES
from martloom.session import materialize, state_dir
from martloom.sources.tables import VersionedTables

OPERATIONAL_TABLES = ["customers", "products", "orders", "order_items"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named table of a data folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def files_digest(spark: SparkSession, folder: str, name: str) -> str:
    """Stands for the files of a table: their names, sizes and times of change."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder.rstrip('/')}/{name}.parquet")
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = files.agg(F.count(F.lit(1)), F.sum(each)).first()
    return f"{row[0]}:{row[1]}"


def _missing(staged: DataFrame) -> dict[str, int]:
    """Staged lines by the first thing they lack to define an order, and those without a product."""
    no_id, no_date = F.col("order_id").isNull(), F.col("order_date").isNull()
    return staged.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(no_id).alias("no_order_id"),
        F.count_if(~no_id & no_date).alias("no_order_date"),
        F.count_if(~no_id & ~no_date & F.col("customer_id").isNull()).alias("no_customer"),
        F.count_if(~no_id & F.col("product_id").isNull()).alias("no_product"),
    ).first().asDict()


def _load_report(spark: SparkSession, missing: dict[str, int], items: int) -> DataFrame:
    """Lines skipped as order headers and lines dropped as items, by reason."""
    rows = [("orders", r, missing[r]) for r in ("no_order_id", "no_order_date", "no_customer")]
    rows += [("order_items", r, missing[r]) for r in ("no_order_id", "no_product")]
    rows.append(("order_items", "order_not_loaded", missing["lines"] - items - missing["no_order_id"] - missing["no_product"]))
    return spark.createDataFrame(rows, "table_name string, reason string, lines long").coalesce(1)


def load_operational(staged: DataFrame, store: VersionedTables, tag: str | None = None) -> OperationalTables:
    """Build customers and products, then orders, then items, each written
    and read back before the next step uses it; check all four; publish.

    Orders carry their load time in ``created_at``.  The version's
    ``load_report`` table counts the lines left out, by reason."""
    spark = staged.sparkSession
    # Customers, products and the order-candidate reduction only read the
    # staged lines, so they run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        customers_f = pool.submit(normalize_customers, staged)
        products_f = pool.submit(normalize_products, staged)
        pairs_f = pool.submit(lambda: materialize(order_pairs(order_candidates(staged)), "order-pairs"))
        missing_f = pool.submit(_missing, staged)
        first = {"customers": customers_f.result(), "products": products_f.result()}
        pairs = pairs_f.result()
    version = store.write(first)
    customers = spark.read.parquet(store.path("customers", version))
    products = spark.read.parquet(store.path("products", version))
    store.write({"orders": with_defaults(normalize_orders(staged, customers, pairs), {"created_at": F.localtimestamp()})}, version)
    orders = spark.read.parquet(store.path("orders", version))
    store.write({"order_items": normalize_order_items(staged, orders, products)}, version)
    tables = {n: spark.read.parquet(store.path(n, version)) for n in OPERATIONAL_TABLES}
    counts = counts_of(assert_no_violations(rule_violations(tables, OPERATIONAL_RULES)))
    store.write({"load_report": _load_report(spark, missing_f.result(), counts["order_items"])}, version)
    store.publish(version, counts, tag)
    return OperationalTables(**tables, keys_dense_by_id=True)


@dataclass
class Warehouse:
    """Published operational tables and star built from one staging input."""

    oltp_store: VersionedTables
    oltp_version: str
    star: Star

    @property
    def oltp(self) -> OperationalTables:
        return OperationalTables(
            **{n: self.oltp_store.read(n, self.oltp_version) for n in OPERATIONAL_TABLES}, keys_dense_by_id=True
        )


def build_warehouse_from(staged: DataFrame, root: str, tag: str | None = None) -> Warehouse:
    """Load the staged lines and rebuild the star under ``root``; ``tag`` names the input."""
    spark = staged.sparkSession
    oltp_store = VersionedTables(spark, f"{root}/oltp")
    oltp = load_operational(staged, oltp_store, tag)
    version = oltp_store.latest()
    return Warehouse(oltp_store, version, build_star(oltp, VersionedTables(spark, f"{root}/star"), tag))


# Warehouses found or built in this process, by application, folder and input.
_KNOWN: dict[tuple[str, str, str], Warehouse] = {}
_LOCK = threading.Lock()


def _published(spark: SparkSession, root: str, tag: str) -> Warehouse | None:
    oltp, star = VersionedTables(spark, f"{root}/oltp"), VersionedTables(spark, f"{root}/star")
    versions = oltp.version_for(tag), star.version_for(tag)
    return Warehouse(oltp, versions[0], Star(star, versions[1])) if all(versions) else None


def find_warehouse(spark: SparkSession, folder: str) -> Warehouse | None:
    """The warehouse of the staged files as they are now, if one is published."""
    tag = files_digest(spark, folder, "sales_raw")
    root = state_dir(spark, "warehouse", folder.rstrip("/"))
    return _KNOWN.get((spark.sparkContext.applicationId, root, tag)) or _published(spark, root, tag)


def warehouse_for(spark: SparkSession, folder: str, rebuild: bool = False) -> Warehouse:
    """The published warehouse of ``folder``.

    It lives in a folder named after its input, where later applications find
    it.  It is built when there is none for the staged files as they are now,
    or on ``rebuild``; until the new one is published, readers keep the old."""
    tag = files_digest(spark, folder, "sales_raw")
    root = state_dir(spark, "warehouse", folder.rstrip("/"))
    key = (spark.sparkContext.applicationId, root, tag)
    with _LOCK:
        known = None if rebuild else _KNOWN.get(key) or _published(spark, root, tag)
        _KNOWN[key] = known or build_warehouse_from(read_table(spark, folder, "sales_raw"), root, tag)
        return _KNOWN[key]
