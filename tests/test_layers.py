"""Tables kept as a base and changes, tiered merging, and the refreshed star against a full build; rows are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from martloom.plans.load import build_warehouse_from, read_table
from martloom.plans.refresh import live_star, refresh_star, start_star
from martloom.plans.warehouse import STAR_TABLES
from martloom.session import new_work_dir
from martloom.sources.layers import LayeredTables
from martloom.sources.tables import CommitLog, VersionedTables

from compare import as_multiset


def test_changes_merge_like_a_dictionary(spark):
    store = LayeredTables(spark, new_work_dir(spark, "layers"), {"t": "k", "u": "k"})
    pick, plain = random.Random(4), {k: [k] for k in range(40)}
    frame = lambda rows: spark.createDataFrame([(k, v) for k, vs in rows.items() for v in vs], "k int, v int")
    store.publish(store.write({"t": frame(plain), "u": frame({1: [1]})}), {"t": 40, "u": 1})
    most = 0
    for step in range(7):
        new = {pick.randint(0, 60): [pick.randint(0, 9)] * pick.randint(1, 2) for _ in range(3)}
        gone = pick.sample(sorted(plain), 2)
        plain = {k: v for k, v in plain.items() if k not in gone} | new
        keys = spark.createDataFrame([(k,) for k in [*gone, *new]], "k int")
        store.publish_change(store.write_change({"t": frame(new)}, {"t": keys}), {"t": sum(map(len, plain.values())), "u": 1}, f"step {step}")
        store.fold()
        most = max(most, len(store.layers(store.latest())))
        assert sorted(map(tuple, store.read("t").collect())) == sorted((k, v) for k, vs in plain.items() for v in vs)
        assert store.read("u").count() == 1 and store.version_for(f"step {step}") == store.latest()
    assert 1 < most <= 4
    made, first_layer = len(store._made), store.layers(store.latest())[0]
    with store.hold() as held:
        store.publish(store.write({"t": frame({1: [1]}), "u": frame({1: [1]})}), {"t": 1, "u": 1})
        gone = store.remove_unused()
        assert gone and first_layer not in gone and store.read("t", held).count() == sum(map(len, plain.values()))
    assert len(gone) + len(store.remove_unused()) == made and store.remove_unused() == []
    assert store.read("t").count() == 1
    # Another run's versions are left alone.
    other = VersionedTables(spark, store.root)
    other.publish(other.write({"t": frame({2: [2]})}), {"t": 1})
    assert other.remove_unused() == []


def test_tiers_bound_the_rewriting(spark):
    log = CommitLog(spark, new_work_dir(spark, "log"), spark.createDataFrame([], "x int").schema)
    rewritten = 0
    for k in range(9):
        log.append(spark.createDataFrame([(k,)], "x int"), [f"t{k}"])
        rewritten += log.compact_tiers(3)
    assert rewritten == 4 and len(log.live_commits()) == 1
    assert log.remove_retired() == 12 and log.remove_retired() == 0
    assert sorted(r.x for r in log.read().collect()) == list(range(9)) and all(log.has(f"t{k}") for k in range(9))


def _plain(star):
    """The star without surrogate keys."""
    facts = star.fact.join(star.customers, "customer_sk").join(star.products, "product_sk").join(star.ship_modes, "ship_mode_sk", "left")
    tables = {n: star.table(n).drop("customer_sk", "product_sk", "ship_mode_sk") for n in STAR_TABLES if n != "fact_sales"}
    tables["fact_sales"] = facts.drop("fact_id", "customer_sk", "product_sk", "ship_mode_sk")
    return {n: as_multiset(df.collect()) for n, df in tables.items()}


def test_refreshed_star_equals_a_full_build(spark, data_root):
    staged = read_table(spark, f"{data_root}/odd", "sales_raw")
    cuts = staged.select(F.percentile("batch_id", F.array(F.lit(0.7), F.lit(0.9)))).first()[0]
    store = live_star(spark, new_work_dir(spark, "live"))
    start_star(staged.where(F.col("batch_id") <= cuts[0]), store)
    for low, high in ((cuts[0], cuts[1]), (cuts[1], 10**9)):
        seen = staged.where(F.col("batch_id") <= high)
        star = refresh_star(store, seen, seen.where(F.col("batch_id") > low), f"up to {high}")
    assert refresh_star(store, staged, staged.limit(0)).version == star.version
    full = build_warehouse_from(staged, new_work_dir(spark, "full")).star
    assert _plain(star) == _plain(full)
    assert {r.table_name: r.row_count for r in star.counts().where(F.col("table_name").isin(STAR_TABLES)).collect()} == {n: full.table(n).count() for n in STAR_TABLES}
