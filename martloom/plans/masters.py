"""Keyed maintenance of existing operational tables: upserts into the
customer and product masters, insert-only order loads, integrity checks and
order deletions with cascading item deletes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions.clean import strip_spaces
from martloom.operators.keys import delete_cascade, insert_if_absent, orphans, upsert_by_key
from martloom.operators.quality import assert_no_violations, counts_of, rule_violations
from martloom.plans.normalize import cleaned_entities, headers_from_pairs, order_candidates, order_pairs
from martloom.schema import CUSTOMER_ATTRS, MONEY_SUM, ORDERS, PRODUCT_ATTRS
from martloom.session import materialize
from martloom.sources.tables import VersionedTables


def upsert_customer_master(master: DataFrame, staged: DataFrame, load_time: Column) -> DataFrame:
    """Known ids keep their key and take every cleaned staged attribute
    (NULLs too); new ids get keys after the current largest, in id order.
    Changed and new rows are stamped with ``load_time`` in ``updated_at``."""
    source = cleaned_entities(staged, "customer_id", CUSTOMER_ATTRS)
    return upsert_by_key(master, source, "customer_id", "customer_key", CUSTOMER_ATTRS, load_time, "updated_at")


def upsert_product_master(master: DataFrame, staged: DataFrame, load_time: Column) -> DataFrame:
    source = cleaned_entities(staged, "product_id", PRODUCT_ATTRS)
    return upsert_by_key(master, source, "product_id", "product_key", PRODUCT_ATTRS, load_time, "updated_at")


def insert_new_orders(
    order_master: DataFrame,
    customers: DataFrame,
    staged: DataFrame,
    load_time: Column,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Existing orders unchanged, plus staged orders whose id the master
    lacks, keyed after its largest key in order-id order.  Running it again
    on its own output adds nothing.  ``pairs`` may hold the already reduced
    :func:`order_pairs` of ``staged``."""
    if pairs is None:
        pairs = order_pairs(order_candidates(staged))
    headers = headers_from_pairs(pairs, customers)
    master = order_master.select(*ORDERS, "created_at")
    return insert_if_absent(master, headers.withColumn("created_at", load_time), "order_id", "order_key")


MASTER_RULES = {
    "customer_master": {"not_null": ["customer_key", "customer_id"], "unique": ["customer_key", "customer_id"]},
    "product_master": {"not_null": ["product_key", "product_id"], "unique": ["product_key", "product_id"]},
    "order_master": {
        "not_null": ["order_key", "order_id", "customer_key", "order_date"],
        "unique": ["order_key", "order_id"],
        "foreign": [("customer_key", "customer_master", "customer_key")],
    },
}


def master_constraint_check(customer_master: DataFrame, product_master: DataFrame, order_master: DataFrame) -> DataFrame:
    return rule_violations(
        {"customer_master": customer_master, "product_master": product_master, "order_master": order_master},
        MASTER_RULES,
    ).where(F.col("rule") != "rows")


def publish_masters(store: VersionedTables, version: str, names: list[str], tag: str | None = None) -> None:
    """Publish written masters if they keep their not-null and unique rules.
    Orders may point to customers that are gone; that is reported, not refused.
    ``tag`` names the staged lines they were made from."""
    tables = {n: store.read(n, version) for n in names}
    rules = {n: {k: v for k, v in MASTER_RULES[n].items() if k != "foreign"} for n in names}
    store.publish(version, counts_of(assert_no_violations(rule_violations(tables, rules))), tag)


def master_foreign_key_orphans(order_master: DataFrame, customer_master: DataFrame) -> DataFrame:
    return orphans(order_master, "customer_key", customer_master, "customer_key").select(
        "order_key", "order_id", "customer_key"
    )


@dataclass
class DeletionResult:
    deleted: DataFrame  # one row per deleted order with its item count and sales
    orders: DataFrame  # orders left after the deletion
    order_items: DataFrame  # items left after the cascade
    unmatched: DataFrame  # requests that named no order


def delete_orders(orders: DataFrame, items: DataFrame, requests: DataFrame) -> DeletionResult:
    """Apply deletion requests: an order named by a request (order id with
    U+0020 trimmed, case kept) is removed with all its items; repeated
    requests count once; requests naming no order are listed."""
    req = requests.select(strip_spaces("order_id").alias("order_id"), "requested_at")
    per_order = req.groupBy("order_id").agg(F.min("requested_at").alias("first_requested_at"))
    # Written out, so that Spark knows how few they are and doesn't shuffle all items to find theirs.
    doomed = materialize(orders.select("order_key", "order_id").join(per_order, "order_id"), "doomed-orders")
    item_totals = items.join(doomed.select("order_key"), "order_key", "left_semi").groupBy("order_key").agg(
        F.count(F.lit(1)).alias("items_deleted"), F.sum("line_total").cast(MONEY_SUM).alias("sales_deleted")
    )
    deleted = doomed.join(item_totals, "order_key", "left").select(
        "order_key",
        "order_id",
        F.coalesce("items_deleted", F.lit(0)).cast("long").alias("items_deleted"),
        F.coalesce("sales_deleted", F.lit(0).cast(MONEY_SUM)).alias("sales_deleted"),
        "first_requested_at",
    )
    orders_left, items_left = delete_cascade(orders, items, doomed, "order_key")
    unmatched = req.join(orders.select("order_id"), "order_id", "left_anti")
    return DeletionResult(
        deleted=deleted,
        orders=orders_left,
        order_items=items_left,
        unmatched=unmatched,
    )
