"""All-or-nothing publishing: a refresh that breaks a rule is rejected and
readers keep seeing the previous version."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from martloom.operators.quality import IntegrityError
from martloom.plans.load import load_operational, read_table
from martloom.plans.normalize import OperationalTables
from martloom.plans.warehouse import build_star
from martloom.sources.tables import CommitLog, VersionedTables


def test_broken_refresh_keeps_previous_star(spark, data_root):
    staged = read_table(spark, f"{data_root}/sf0.001", "sales_raw")
    root = tempfile.mkdtemp(prefix="publish-")
    oltp = load_operational(staged, VersionedTables(spark, f"{root}/oltp"))
    store = VersionedTables(spark, f"{root}/star")
    first = build_star(oltp, store)
    before = store.latest()
    assert before == first.version
    facts_before = first.fact.count()
    # An order whose customer key points nowhere: the fact loses rows and a
    # dimension key goes missing, so the refresh must be refused.
    bad_orders = oltp.orders.withColumn(
        "customer_key", F.when(F.col("order_key") == 1, F.lit(-1)).otherwise(F.col("customer_key"))
    )
    broken = OperationalTables(oltp.customers, oltp.products, bad_orders, oltp.order_items, keys_dense_by_id=True)
    with pytest.raises(IntegrityError):
        build_star(broken, store)
    assert store.latest() == before
    assert store.read("fact_sales").count() == facts_before


def test_commit_log_skips_committed_tags(spark):
    log = CommitLog(spark, tempfile.mkdtemp(prefix="log-"), spark.createDataFrame([], "x int").schema)
    log.append(spark.createDataFrame([(1,), (2,)], "x int"), ["a"])
    assert log.has("a") and not log.has("b")
    assert sorted(r.x for r in log.read().collect()) == [1, 2]


def test_commit_log_compaction_keeps_rows_and_tags(spark):
    log = CommitLog(spark, tempfile.mkdtemp(prefix="log-"), spark.createDataFrame([], "x int, b int").schema, partition_by=["b"])
    for i in range(5):
        log.append(spark.createDataFrame([(i, i % 2), (i + 10, 1)], "x int, b int"), [f"t{i}"])
    before = sorted(tuple(r) for r in log.read().collect())
    assert log.compact() is not None
    assert len(log.live_commits()) == 1
    assert sorted(tuple(r) for r in log.read().collect()) == before
    assert all(log.has(f"t{i}") for i in range(5))
    log.append(spark.createDataFrame([(99, 0)], "x int, b int"), ["t5"])
    assert log.read().count() == len(before) + 1
    assert log.compact() is not None and log.read().count() == len(before) + 1
