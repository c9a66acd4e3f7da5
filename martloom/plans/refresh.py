"""Keeping a published star up to date with new lines, order by order.

A new line can change the header of an order that is there already, and so the date or
customer of all its facts.  So every order that new lines touch is worked out again from
all its lines; all other facts stay where they are.  What changed is published as a
layer on top of the star, which readers merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.clean import strip_spaces
from martloom.functions.dates import date_key
from martloom.operators.keys import assign_dense_keys, max_key
from martloom.operators.quality import assert_no_violations, rule_violations
from martloom.plans.load import files_digest, find_warehouse, load_operational, warehouse_for
from martloom.plans.normalize import cleaned_entities, item_lines, order_candidates, order_headers
from martloom.plans.warehouse import STAR_TABLES, Star, build_star, dim_date
from martloom.schema import CUSTOMER_ATTRS, DIM_CUSTOMER, DIM_PRODUCT, DIM_SHIP_MODE, FACT_SALES, PRODUCT_ATTRS, STAR_RULES
from martloom.session import materialize, new_work_dir, state_dir
from martloom.sources.layers import LayeredTables
from martloom.sources.tables import VersionedTables

# By which column a change replaces earlier rows.  Order headers are kept with the star:
# the calendar and the ship modes cover orders without facts, too.
_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_date": "date_sk",
    "dim_ship_mode": "ship_mode",
    "fact_sales": "dd_order_id",
    "order_headers": "order_id",
}
_HEADER = ["order_id", "order_date", "ship_date", "ship_mode"]


def live_star(spark: SparkSession, root: str) -> LayeredTables:
    """Where a star that is kept up to date lives."""
    return LayeredTables(spark, root, _KEYS)


def start_star(staged: DataFrame, store: LayeredTables, tag: str | None = None) -> Star:
    """Build the whole star of ``staged`` as the base of later changes."""
    oltp = load_operational(staged, VersionedTables(staged.sparkSession, new_work_dir(staged.sparkSession, "oltp")))
    return build_star(oltp, store, tag, beside={"order_headers": oltp.orders.select(*_HEADER)})


def _changed_members(dim: DataFrame, new: DataFrame, entity: str, attrs: list[str], columns: list[str]) -> DataFrame:
    """Members whose attributes the new lines change, under their key, and new members after the largest key."""
    found = cleaned_entities(new, f"{entity}_id", attrs)
    both = found.alias("n").join(dim.alias("d"), f"{entity}_id", "left")
    merged = [F.greatest(F.col(f"n.{a}"), F.col(f"d.{a}")).alias(a) for a in attrs]
    is_new = F.col(f"{entity}_sk").isNull()
    changed = ~F.struct(*merged).eqNullSafe(F.struct(*[F.col(f"d.{a}").alias(a) for a in attrs]))
    rows = materialize(both.where(is_new | changed).select(f"{entity}_sk", f"{entity}_id", *merged), f"changed-{entity}")
    added = assign_dense_keys(rows.where(is_new).drop(f"{entity}_sk"), [f"{entity}_id"], f"{entity}_sk", start_after=max_key(dim, f"{entity}_sk"))
    return rows.where(~is_new).select(*columns).unionByName(added.select(*columns))


def refresh_star(store: LayeredTables, staged: DataFrame, new: DataFrame, tag: str | None = None) -> Star:
    """Bring the star up to date with the ``new`` ones among the ``staged`` lines.

    Afterwards it holds what a full build makes of ``staged``, but for the numbers of surrogate
    keys.  Not-null, unique and foreign keys of the changed rows are checked before
    the change is published; without new lines nothing changes."""
    before = Star(store, store.latest())
    if new.isEmpty():
        return before
    changed = {
        "dim_customer": _changed_members(before.customers, new, "customer", CUSTOMER_ATTRS, DIM_CUSTOMER),
        "dim_product": _changed_members(before.products, new, "product", PRODUCT_ATTRS, DIM_PRODUCT),
    }
    changed = {n: materialize(df, n) for n, df in changed.items()}
    members = {n: before.table(n).join(df.select(_KEYS[n]), _KEYS[n], "left_anti").unionByName(df) for n, df in changed.items()}
    touched = materialize(new.where("order_id is not null").select(strip_spaces("order_id").alias("order_id")).distinct(), "touched-orders")
    lines = staged.withColumn("order_id", strip_spaces("order_id")).join(touched, "order_id", "left_semi")
    lines = materialize(lines, "lines-of-touched-orders")
    customers = members["dim_customer"].select("customer_id", F.col("customer_sk").alias("customer_key"))
    headers = materialize(order_headers(order_candidates(lines), customers), "touched-headers")

    others = before.table("order_headers").join(touched, "order_id", "left_anti")
    orders = others.unionByName(headers.select(*_HEADER))
    # Modes and days may also leave with the orders that had them.
    present = orders.where("ship_mode is not null").select("ship_mode").distinct()
    modes = before.ship_modes.join(present, "ship_mode", "left_semi")
    added = assign_dense_keys(present.join(before.ship_modes, "ship_mode", "left_anti"), ["ship_mode"], "ship_mode_sk", start_after=max_key(before.ship_modes, "ship_mode_sk"))
    ship_modes = materialize(modes.select(*DIM_SHIP_MODE).unionByName(added.select(*DIM_SHIP_MODE)), "ship-modes")

    first_id = max_key(before.fact, "fact_id") + 1
    facts = (
        item_lines(lines)
        .join(headers, "order_id")
        .join(members["dim_product"].select("product_id", "product_sk"), "product_id")
        .join(ship_modes, "ship_mode", "left")
        .select(
            (F.lit(first_id) + F.monotonically_increasing_id()).alias("fact_id"),
            F.col("customer_key").alias("customer_sk"),
            "product_sk",
            date_key("order_date").alias("order_date_sk"),
            date_key("ship_date").alias("ship_date_sk"),
            "ship_mode_sk",
            F.col("order_id").alias("dd_order_id"),
            F.col("unit_price").alias("sales"),
        )
        .select(*FACT_SALES)
    )
    rows = {**changed, "dim_ship_mode": ship_modes, "dim_date": dim_date(orders), "fact_sales": facts, "order_headers": headers.select(*_HEADER)}
    replaced = {
        "dim_ship_mode": before.ship_modes.select("ship_mode"),
        "dim_date": before.dates.select("date_sk"),
        "fact_sales": touched.withColumnRenamed("order_id", "dd_order_id"),
        "order_headers": touched,
    }
    version = store.write_change(rows, replaced)
    layers = [*store.layers(before.version), version]
    after = {n: store.merged(n, layers) for n in STAR_TABLES}
    written = store.spark.read.parquet(store.path("fact_sales", version))
    assert_no_violations(rule_violations({**after, "fact_sales": written}, STAR_RULES))
    store.publish_change(version, {n: df.count() for n, df in after.items()}, tag)
    return Star(store, store.fold() or version)


def star_for(spark: SparkSession, folder: str) -> Star:
    """The star of a data folder as it is now: the built or the refreshed one, whichever is
    published; it is built only if there is neither."""
    found = find_warehouse(spark, folder)
    if found is None:
        store = live_star(spark, state_dir(spark, "live-star", folder.rstrip("/")))
        version = store.version_for(files_digest(spark, folder, "sales_raw"))
        if version:
            return Star(store, version)
    return (found or warehouse_for(spark, folder)).star


def deliver(spark: SparkSession, folder: str, old: DataFrame, new: DataFrame) -> tuple[Star, Star]:
    """The stars before and after a delivery, the latter published for later sessions.

    The star of the ``old`` lines is the one left by the last delivery, or is built
    if there is none.  Running it again on the same files changes nothing."""
    tag = files_digest(spark, folder, "sales_raw")
    store = live_star(spark, state_dir(spark, "live-star", folder.rstrip("/")))
    before = store.version_for(f"before {tag}") or start_star(old, store, f"before {tag}").version
    after = store.version_for(tag)
    if after is None:
        after = refresh_star(store, old.unionByName(new), new, tag).version
    return Star(store, before), Star(store, after)
