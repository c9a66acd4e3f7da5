"""Extracts, history and demand against their reference SQL; the reorder estimates against what
happened; the daily run against its parts."""

from __future__ import annotations

import datetime as dt
import shutil
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from martloom import jobs
from martloom.functions.dates import key_to_date
from martloom.plans.extract_sql import EXTRACT_SQL
from martloom.plans.load import build_warehouse_from, read_table
from martloom.plans.outlook import plan_stock
from martloom.plans.repeats import repeated_batches
from martloom.session import new_work_dir

from compare import as_multiset, assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(EXTRACT_SQL))
def test_extract_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, path), path, EXTRACT_SQL[name])


def test_reorder_estimates_rank_and_calibrate(spark, data_root):
    rows = jobs.customer_reorder_propensity(spark, f"{data_root}/sf0.01").collect()
    assert all(0 <= r.propensity <= 1 for r in rows) and len({r.customer_id for r in rows}) == len(rows)
    tested = [(r.backtest_propensity, r.ordered) for r in rows if r.ordered is not None]
    yes, no = ([p for p, o in tested if o is wanted] for wanted in (True, False))
    assert len(yes) >= 50 and len(no) >= 50
    wins = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert wins / len(yes) / len(no) > 0.8
    assert abs(sum(p for p, _ in tested) / len(tested) - len(yes) / len(tested)) < 0.1


def test_stock_plan_suffices_at_less_cost_than_last_months_demand(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.plan_product_stock(spark, folder).collect()
    star, today = jobs._star(spark, folder), jobs._loaded_until(spark, folder)
    sold = Counter()
    facts = star.fact.join(star.products, "product_sk").groupBy("product_id", key_to_date("order_date_sk").alias("day")).count()
    for r in facts.where(F.col("day") <= F.lit(today)).collect():
        sold[r.product_id, (today - r.day).days // 30] += r["count"]
    assert {r.product_id for r in rows} == {p for p, _ in sold} and len({r.product_id for r in rows}) == len(rows)
    assert all(r.stock_level >= 0 for r in rows)
    tested = [r for r in rows if r.backtest_level is not None]
    assert {r.product_id for r in tested} == {p for p, k in sold if k > 0}
    assert all(r.backtest_demand == sold[r.product_id, 0] for r in tested)

    def loss(level: int, demand: int) -> float:
        return 0.9 * max(demand - level, 0) + 0.1 * max(level - demand, 0)

    assert sum(loss(r.backtest_level, r.backtest_demand) for r in tested) <= 0.8 * sum(loss(sold[r.product_id, 1], r.backtest_demand) for r in tested)


def test_stock_plan_of_few_facts(spark):
    # Made-up facts: a product that is new, one last sold long ago, and one sold only after today.
    fact = spark.createDataFrame([(1, 20240110), (1, 20240110), (2, 20200101), (3, 20240301)], "product_sk long, order_date_sk int")
    products = spark.createDataFrame([(k, f"p{k}") for k in range(1, 5)], "product_sk long, product_id string")
    plan = {r.product_id: tuple(r)[1:] for r in plan_stock(SimpleNamespace(fact=fact, products=products), dt.date(2024, 1, 15)).collect()}
    assert set(plan) == {"p1", "p2"}
    assert plan["p1"][0] >= 2 and plan["p1"][1:] == (None, None)
    assert plan["p2"][1:] == (0, 0)
    assert plan_stock(SimpleNamespace(fact=fact.limit(0), products=products), dt.date(2024, 1, 15)).count() == 0


def test_daily_run_drops_repeats_and_deleted_orders(spark, data_root, tmp_path):
    for name in ("sales_raw", "landing_files", "order_deletions"):
        source = f"{data_root}/odd/{name}.parquet"
        (shutil.copytree if spark.read.parquet(source).inputFiles()[0].count(".parquet/") else shutil.copy)(source, tmp_path / f"{name}.parquet")
    folder = str(tmp_path)
    found = as_multiset(jobs.run_daily_load(spark, folder).collect())
    requests = read_table(spark, folder, "order_deletions").select(F.trim("order_id").alias("dd_order_id"))
    landed = jobs._landing_area(spark, folder).lines.read()
    landed = landed.join(read_table(spark, folder, "landing_files").select(F.col("path").alias("source_name"), F.col("landed_at").cast("timestamp_ntz")), "source_name")
    staged = read_table(spark, folder, "sales_raw")
    lines = staged.unionByName(landed.withColumn("loaded_at", F.col("landed_at")).select(*staged.columns))
    kept = lines.join(repeated_batches(lines), "batch_id", "left_anti")
    star = build_warehouse_from(kept, new_work_dir(spark, "plain")).star
    facts = star.fact.join(requests, "dd_order_id", "left_anti").join(star.customers, "customer_sk").join(star.products, "product_sk").join(star.dates.select(F.col("date_sk").alias("order_date_sk"), "year", "month"), "order_date_sk")
    expected = facts.groupBy("year", "month", "region", "category").agg(
        F.count("*").alias("lines"), F.count_distinct("dd_order_id").alias("orders"), F.sum("sales").cast("decimal(24,2)").alias("total_sales")
    )
    assert found == as_multiset(expected.collect()) and found
    # A run without anything new changes nothing.
    staged_before = jobs._landing_area(spark, folder).lines.read().count()
    assert as_multiset(jobs.run_daily_load(spark, folder).collect()) == found
    assert jobs._landing_area(spark, folder).lines.read().count() == staged_before > 0
