"""Loading staged batches in several incremental loads: same tables as the
one-pass rules, items never added twice, reloading a batch adds nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from martloom import jobs
from martloom.plans.incremental import IncrementalLoader
from martloom.plans.load import read_table


def test_incremental_loads_match_one_pass(spark, data_root):
    folder = f"{data_root}/odd"
    staged = read_table(spark, folder, "sales_raw")
    loader = IncrementalLoader(spark, tempfile.mkdtemp(prefix="incr-"))
    ids = sorted(r.batch_id for r in staged.select("batch_id").distinct().collect())
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    assert loader.load(staged.where(F.col("batch_id") < cut1)) > 0
    assert loader.load(staged.where(F.col("batch_id") < cut2)) > 0  # overlaps: old batches skipped
    assert loader.load(staged) > 0
    assert loader.load(staged) == 0  # everything loaded already

    attrs = ["customer_id", "customer_name", "segment", "country", "city", "state", "postal_code", "region"]
    got = sorted(map(tuple, loader.table("customers").select(*attrs).collect()), key=str)
    want = sorted(map(tuple, jobs.normalize_customers(spark, folder).select(*attrs).collect()), key=str)
    assert got == want

    replay = {r.order_id: (r.order_key, r.customer_id, r.order_date, r.ship_date, r.ship_mode) for r in jobs.replay_batches_in_order(spark, folder).collect()}
    cust = {r.customer_key: r.customer_id for r in loader.table("customers").collect()}
    orders = {r.order_id: (r.order_key, cust[r.customer_key], r.order_date, r.ship_date, r.ship_mode) for r in loader.table("orders").collect()}
    assert orders == replay

    # Each line is matched once, when its batch is loaded: it becomes an item
    # if its order had been inserted by then (by its own or an earlier batch).
    firsts = jobs.replay_batches_in_order(spark, folder).select("order_id", "first_batch_id")
    lines = staged.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        F.trim("order_id").alias("order_id"), "batch_id"
    )
    expected = lines.join(firsts, "order_id").where(F.col("first_batch_id") <= F.col("batch_id")).count()
    items = loader.order_items()
    assert items.count() == expected
    assert expected <= jobs.normalize_order_items(spark, folder).count()
    assert items.select("item_key").distinct().count() == items.count()
