"""Operational load: staged order lines -> customers, products, orders and
order items.

Rules (shared by the batch, incremental and streaming loaders):

* A customer or product is the id with all ASCII whitespace removed
  (:func:`id_key`); rows with a NULL id are skipped before cleaning.
* Each attribute survives as the code-point maximum of its cleaned values
  (U+0020 trimmed, blank -> NULL), per column, so one row may mix lines.
* An order is one trimmed order id.  Candidate lines need an order id, an
  order date and a known customer; the winning line is the lowest
  ``(order_date, ship_date, ship_mode, customer_id)`` with NULLs last.
* Every staged line whose order and product exist becomes an item with
  quantity 1 and the line amount (0.00 when missing) as price, repeats
  included.
* Surrogate keys are dense, in business-key order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions.clean import blank_to_null, id_key, money_or_zero, strip_spaces
from martloom.operators.keys import assign_dense_keys, different_rows, lowest_of_few, lowest_per_key
from martloom.operators.projections import with_defaults, with_generated
from martloom.schema import (
    CUSTOMER_ATTRS,
    CUSTOMERS,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_ATTRS,
    PRODUCTS,
)

ORDER_WINNER_ORDER = ["order_date", "ship_date", "ship_mode", "customer_id"]


def cleaned_entities(staged: DataFrame, id_col: str, attrs: list[str]) -> DataFrame:
    """Per-id survivors: one row per key(id), each attribute the maximum of
    its cleaned values.  Lines that agree in all of them are first made one by
    hashing, before the shuffle: a customer holding a large share of the lines does
    not skew a task, and only different rows are sorted for ``max``."""
    rows = staged.where(F.col(id_col).isNotNull()).select(
        id_key(id_col).alias(id_col), *[blank_to_null(a).alias(a) for a in attrs]
    )
    return different_rows(rows).groupBy(id_col).agg(*[F.max(a).alias(a) for a in attrs])


def normalize_customers(staged: DataFrame) -> DataFrame:
    survivors = cleaned_entities(staged, "customer_id", CUSTOMER_ATTRS)
    return assign_dense_keys(survivors, ["customer_id"], "customer_key").select(*CUSTOMERS)


def normalize_products(staged: DataFrame) -> DataFrame:
    survivors = cleaned_entities(staged, "product_id", PRODUCT_ATTRS)
    return assign_dense_keys(survivors, ["product_id"], "product_key").select(*PRODUCTS)


def order_candidates(staged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines that may define an order header, in cleaned form."""
    return staged.where(
        F.col("order_id").isNotNull() & F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
    ).select(
        strip_spaces("order_id").alias("order_id"),
        "order_date",
        "ship_date",
        blank_to_null("ship_mode").alias("ship_mode"),
        id_key("customer_id").alias("customer_id"),
        *extra,
    )


def order_pairs(candidates: DataFrame) -> DataFrame:
    """The lowest candidate line per (order, customer): lines reduced to about
    one row per order before any lookup.

    Lines are moved once, by the key, and not a second time between the steps of the
    reduction.  Those of an order are staged side by side, so they compress well on the way."""
    key = ["order_id", "customer_id"]
    return lowest_per_key(
        candidates.repartition(*key), key, ["order_date", "ship_date", "ship_mode"],
        ["order_date", "ship_date", "ship_mode"],
    )


def headers_from_pairs(pairs: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep pairs whose customer is in ``customers`` and take the overall
    winner per order, with that customer's ``customer_key``."""
    known = pairs.join(customers.select("customer_id", "customer_key"), "customer_id", "inner")
    return lowest_of_few(
        known, ["order_id"], ORDER_WINNER_ORDER,
        ["order_date", "ship_date", "ship_mode", "customer_id", "customer_key"],
    )


def order_headers(candidates: DataFrame, customers: DataFrame) -> DataFrame:
    """One winning header per order id among candidates whose customer is in
    ``customers``, with that customer's ``customer_key``.

    Candidates are first reduced to one row per (order, customer), which
    shrinks the input of the customer lookup from lines to orders, then the
    overall winner per order is taken (the winner over all lines is the
    winner over each customer's best line).
    """
    return headers_from_pairs(order_pairs(candidates), customers)


def normalize_orders(staged: DataFrame, customers: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Order headers with dense keys; ``pairs`` may be the already reduced
    :func:`order_pairs` of ``staged``."""
    if pairs is None:
        pairs = order_pairs(order_candidates(staged))
    headers = headers_from_pairs(pairs, customers)
    return assign_dense_keys(headers, ["order_id"], "order_key").select(*ORDERS)


def item_lines(staged: DataFrame) -> DataFrame:
    """Every staged line with an order id and a product id, cleaned for the
    order and product lookups."""
    return staged.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        strip_spaces("order_id").alias("order_id"),
        id_key("product_id").alias("product_id"),
        money_or_zero("sales").alias("unit_price"),
    )


def normalize_order_items(staged: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items of every staged line whose order and product exist.

    ``item_key`` is unique (partition id in the high bits) with no other
    meaning; it is fixed once the items are written.
    """
    lines = item_lines(staged)
    items = lines.join(orders.select("order_id", "order_key"), "order_id", "inner").join(
        products.select("product_id", "product_key"), "product_id", "inner"
    )
    items = with_defaults(
        items.select(F.monotonically_increasing_id().alias("item_key"), "order_key", "product_key", "unit_price"),
        {"quantity": F.lit(1)},
    )
    return with_generated(items, {"line_total": (F.col("quantity") * F.col("unit_price")).cast(MONEY)}).select(
        *ORDER_ITEMS
    )


@dataclass
class OperationalTables:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    # True when customer and product keys are 1..n in id order, as a fresh
    # load numbers them; the star can then reuse them as its own keys.
    keys_dense_by_id: bool = False

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "orders": self.orders,
            "order_items": self.order_items,
        }
