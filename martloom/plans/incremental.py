"""Batch-by-batch loading of the staging table.

Loading batches one at a time (customers upserted from all lines so far,
orders inserted if absent from the batch's candidates) has a closed form
that needs no loop over batches:

* a customer's key order is ``(first batch it appears in, customer_id)``;
* an order is inserted by the first batch that has a candidate line for it,
  and the winner is the lowest candidate of that batch;
* an order's key order is ``(inserting batch, order_id)``.

So the whole replay is one aggregation and one dense numbering, however many
batches there are, and its result equals the one-batch-at-a-time load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.functions.clean import blank_to_null, id_key, money_or_zero, strip_spaces
from martloom.operators.keys import assign_dense_keys, lowest_per_key
from martloom.plans.normalize import order_candidates
from martloom.schema import CUSTOMER_ATTRS, MONEY, ORDER_ITEMS, PRODUCT_ATTRS
from martloom.session import materialize
from martloom.sources.layers import LayeredTables


def replay_orders(staged: DataFrame) -> DataFrame:
    """Orders as left by loading the staged batches in ascending batch id.

    Candidates need a known customer, i.e. one seen in this or an earlier
    batch; a candidate's own line makes its customer known, so every
    candidate qualifies.
    """
    cands = order_candidates(staged, extra=("batch_id",))
    firsts = lowest_per_key(
        cands,
        ["order_id"],
        ["batch_id", "order_date", "ship_date", "ship_mode", "customer_id"],
        ["batch_id", "customer_id", "order_date", "ship_date", "ship_mode"],
    ).withColumnRenamed("batch_id", "first_batch_id")
    keyed = assign_dense_keys(firsts, ["first_batch_id", "order_id"], "order_key")
    return keyed.select(
        "order_key", "order_id", "customer_id", "order_date", "ship_date", "ship_mode", "first_batch_id"
    )


class IncrementalLoader:
    """Operational tables kept up to date one load at a time.

    Each :meth:`load` takes staged lines, keeps only batches not loaded
    before, and publishes one new version: the customers, products and orders
    that the load changed or added, as a layer over the earlier ones, and the
    items of the new lines.  The item table is the union of the published item
    deltas, so items of an earlier batch are never added again, and the loaded
    batch ids travel in the version's ledger row, so a restarted load skips
    them.  So do the largest keys, which no load has to look for.

    Customers and products keep, per attribute, the maximum over every line
    loaded so far; new ids get keys after the current largest in (first
    batch, id) order.  Orders are inserted from the first batch with a valid
    line and never change; their keys follow (first batch, order id).
    Several new batches in one call give the same tables as loading them one
    by one in batch order.  Unlike a full rebuild, a line whose order only
    becomes valid in a later batch is not turned into an item then.

    :meth:`load_part` takes any part of any batches.  The tables are the same
    in the end however the lines were cut up, but for the numbers of the keys.
    """

    def __init__(self, spark, root: str):
        self.spark = spark
        self.store = LayeredTables(spark, root, {"customers": "customer_id", "products": "product_id", "orders": "order_id"})

    # -- reading -----------------------------------------------------------

    def loaded_batches(self) -> DataFrame:
        tags = self.store.published().where(F.col("tag").startswith("batch:")).select("tag").distinct()
        return tags.select(F.expr("substring(tag, 7)").cast("long").alias("batch_id"))

    def _versions(self) -> list[str]:
        rows = self.store.published().where("table_name = 'order_items_delta'").select("version").distinct().collect()
        return sorted(r.version for r in rows)

    def _largest(self, key_col: str) -> int:
        """The largest key given out so far, from the ledger."""
        row = self.store.published().where(F.col("table_name") == f"largest {key_col}").agg(F.max("row_count")).first()
        return row[0] or 0

    def table(self, name: str) -> DataFrame:
        """``customers``, ``products`` or ``orders`` after the latest load
        (orders also carry the ``first_batch_id`` that inserted them)."""
        return self.store.read(name)

    def order_items(self) -> DataFrame:
        paths = [self.store.path("order_items_delta", v) for v in self._versions()]
        if not paths:
            return self.spark.createDataFrame([], "item_key long, order_key long, product_key long, quantity int, "
                                                  "unit_price decimal(14,2), line_total decimal(14,2)")
        return self.spark.read.parquet(*paths).select(*ORDER_ITEMS)

    # -- loading -----------------------------------------------------------

    def _merge_entities(self, current: DataFrame | None, lines: DataFrame, id_col: str, key_col: str, attrs: list[str]) -> DataFrame:
        rows = lines.where(F.col(id_col).isNotNull()).select(
            id_key(id_col).alias(id_col), "batch_id", *[blank_to_null(a).alias(a) for a in attrs]
        )
        # Lines with equal attributes become one by hashing; ``max`` of text would sort all lines.
        rows = rows.groupBy(id_col, *attrs).agg(F.min("batch_id").alias("batch_id"))
        src = rows.groupBy(id_col).agg(F.min("batch_id").alias("_first_batch"), *[F.max(a).alias(a) for a in attrs])
        if current is None:
            fresh = assign_dense_keys(src, ["_first_batch", id_col], key_col)
            return fresh.select(key_col, id_col, *attrs)
        both = src.alias("s").join(current.alias("c"), id_col, "left")
        merged = [F.greatest(F.col(f"c.{a}"), F.col(f"s.{a}")).alias(a) for a in attrs]
        differs = ~F.struct(*merged).eqNullSafe(F.struct(*[F.col(f"c.{a}").alias(a) for a in attrs]))
        known = F.col(key_col).isNotNull()
        rows = materialize(both.where(~known | differs).select(key_col, id_col, "_first_batch", *merged), "changed-entities")
        fresh = assign_dense_keys(rows.where(~known).drop(key_col), ["_first_batch", id_col], key_col, start_after=self._largest(key_col))
        return rows.where(known).select(key_col, id_col, *attrs).unionByName(fresh.select(key_col, id_col, *attrs))

    def load(self, staged: DataFrame) -> int:
        """Load the batches of ``staged`` not loaded before; returns how many
        batches were loaded."""
        new_lines = materialize(staged.join(self.loaded_batches(), "batch_id", "left_anti"), "incremental-lines")
        batches = sorted(r.batch_id for r in new_lines.select("batch_id").distinct().collect())
        if batches:
            self._add(new_lines, [f"batch:{b}" for b in batches])
        return len(batches)

    def load_part(self, lines: DataFrame, tag: str) -> None:
        """Load lines that may be any part of any batches, once per ``tag``."""
        if self.store.published().where(F.col("tag") == tag).isEmpty():
            self._add(materialize(lines, "incremental-lines"), [tag])

    def _add(self, new_lines: DataFrame, covers: list[str]) -> None:
        first_load = self.store.latest() is None
        changed = {}
        for name, id_col, key_col, attrs in (
            ("customers", "customer_id", "customer_key", CUSTOMER_ATTRS),
            ("products", "product_id", "product_key", PRODUCT_ATTRS),
        ):
            rows = self._merge_entities(None if first_load else self.table(name), new_lines, id_col, key_col, attrs)
            changed[name] = materialize(rows, name)
        members = {n: df if first_load else self._over(n, df) for n, df in changed.items()}
        customers, products = members["customers"], members["products"]

        cands = order_candidates(new_lines, extra=("batch_id",)).join(
            customers.select("customer_id", "customer_key"), "customer_id"
        )
        firsts = lowest_per_key(
            cands,
            ["order_id"],
            ["batch_id", "order_date", "ship_date", "ship_mode", "customer_id"],
            ["batch_id", "customer_id", "customer_key", "order_date", "ship_date", "ship_mode"],
        )
        # Orders keep the batch that inserted them, so a line is only turned
        # into an item if its order existed once its own batch was loaded.  A
        # later part of that batch, or an earlier batch that arrives late, may
        # hold a better line for the header; the order keeps its key.
        header = ["customer_key", "order_date", "ship_date", "ship_mode", "first_batch_id"]
        firsts = firsts.withColumnRenamed("batch_id", "first_batch_id")
        if first_load:
            orders = assign_dense_keys(firsts, ["first_batch_id", "order_id"], "order_key").select("order_key", "order_id", *header)
        else:
            # Only orders that the new lines name can change.
            current = materialize(self.table("orders").join(firsts.select("order_id"), "order_id", "left_semi"), "named-orders")
            known = current.join(customers.select("customer_id", "customer_key"), "customer_key")
            best = lowest_per_key(
                known.select("order_id", "customer_id", *header).unionByName(firsts.select("order_id", "customer_id", *header)),
                ["order_id"],
                ["first_batch_id", "order_date", "ship_date", "ship_mode", "customer_id"],
                header,
            )
            kept = best.join(current.select("order_id", "order_key"), "order_id").select("order_key", "order_id", *header)
            fresh = best.join(current.select("order_id"), "order_id", "left_anti")
            fresh = assign_dense_keys(fresh, ["first_batch_id", "order_id"], "order_key", start_after=self._largest("order_key"))
            orders = kept.subtract(current.select(*kept.columns)).unionByName(fresh.select("order_key", "order_id", *header))
        changed["orders"] = materialize(orders, "orders")
        orders = changed["orders"] if first_load else self._over("orders", changed["orders"])

        start = self._largest("item_key")
        lines = new_lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
            strip_spaces("order_id").alias("order_id"),
            id_key("product_id").alias("product_id"),
            money_or_zero("sales").alias("unit_price"),
            "batch_id",
        )
        if not first_load:
            # Lines without an order so far get another chance.
            lines = lines.unionByName(self.spark.read.parquet(self.store.path("waiting_lines", self._versions()[-1])))
        matched = materialize(
            lines.join(orders.select("order_id", "order_key", "first_batch_id"), "order_id", "left").join(
                products.select("product_id", "product_key"), "product_id", "left"
            ),
            "incremental-items",
        )
        has_order = F.coalesce(F.col("first_batch_id") <= F.col("batch_id"), F.lit(False)) & F.col("product_key").isNotNull()
        items = matched.where(has_order).select(
            (F.lit(start + 1) + F.monotonically_increasing_id()).alias("item_key"),
            "order_key",
            "product_key",
            F.lit(1).alias("quantity"),
            "unit_price",
            F.col("unit_price").cast(MONEY).alias("line_total"),
        )
        version = self.store.write(changed) if first_load else self.store.write_change(changed)
        self.store.write({"order_items_delta": items, "waiting_lines": matched.where(~has_order).select(*lines.columns)}, version)
        written = {n: self.spark.read.parquet(self.store.path(n, version)) for n in [*changed, "order_items_delta"]}
        keys = {"customers": "customer_key", "products": "product_key", "orders": "order_key", "order_items_delta": "item_key"}
        counts, before = {}, {} if first_load else {r.table_name: r.row_count for r in self.store.counts().collect()}
        for name, key in keys.items():
            # Rows with keys beyond the largest so far are new, all others replace earlier ones.
            last = self._largest(key)
            new, largest = written[name].agg(F.count_if(F.col(key) > last), F.max(key)).first()
            counts[name] = new + (before.get(name, 0) if name != "order_items_delta" else 0)
            counts[f"largest {key}"] = max(last, largest or 0)
        # The version is published and its input marked loaded by the same
        # ledger append.
        if first_load:
            self.store.publish(version, counts, covers=covers)
        else:
            self.store.publish_change(version, counts, covers=covers)
            self.store.fold()

    def _over(self, name: str, rows: DataFrame) -> DataFrame:
        """A table as it will be with these rows."""
        key = self.store.keys[name]
        return self.table(name).join(rows.select(key), key, "left_anti").select(*rows.columns).unionByName(rows)
