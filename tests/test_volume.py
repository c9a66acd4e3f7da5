"""How much the loads move: plans that sort or shuffle whole staged lines outgrow large tables.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from martloom.operators import keys
from martloom.operators.keys import lowest_of_few, lowest_per_key
from martloom.operators.quality import duplicate_rows
from martloom.plans.history import customer_loads
from martloom.plans.normalize import cleaned_entities, headers_from_pairs, order_candidates, order_pairs
from martloom.schema import CUSTOMER_ATTRS, SOURCE_COLUMNS, STAGED_SCHEMA


def plan_of(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def staged_lines(spark, n=60):
    rows = []
    for k in range(n):
        own = {"order_id": f"O-{k % 20}", "order_date": dt.date(2024, 1, 1 + k % 3), "customer_id": f"C-{k % 7}", "region": ["North", "West"][k % 2]}
        rows.append(tuple(own.get(c) for c in SOURCE_COLUMNS) + (k % 4, dt.datetime(2024, 2, 1 + k % 4)))
    return spark.createDataFrame(rows, STAGED_SCHEMA)


@pytest.mark.parametrize(
    "reduce",
    [lambda s: cleaned_entities(s, "customer_id", CUSTOMER_ATTRS), customer_loads, lambda s: order_pairs(order_candidates(s))],
    ids=["customers", "customer loads", "orders"],
)
def test_lines_are_reduced_by_hashing_before_they_are_sorted(spark, reduce):
    steps = re.findall(r"HashAggregate|SortAggregate", plan_of(reduce(staged_lines(spark))))
    assert steps[-1] == "HashAggregate" and "SortAggregate" in steps


@pytest.mark.parametrize("most", [keys.SENT_KEYS, 0])
def test_lowest_of_few_equals_lowest_per_key(spark, monkeypatch, most):
    monkeypatch.setattr(keys, "SENT_KEYS", most)
    rows = [(None, "a", 3), ("a", None, 1), ("a", None, None), ("b", "b", 2), ("b", "b", 2), ("c", "", 5), ("", "c", 5)]
    df = spark.createDataFrame(rows, "k string, l string, x int")
    got = lowest_of_few(df, ["k", "l"], ["x"], ["x"])
    assert sorted(map(str, got.collect())) == sorted(map(str, lowest_per_key(df, ["k", "l"], ["x"], ["x"]).collect())) and got.count() == 5


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.col("id").alias("x"))
    apart = plan_of(lowest_of_few(df, ["k"], ["x"], ["x"])).split("LeftAnti")
    assert len(apart) == 2 and "BroadcastHashJoin" in apart[0]


def test_order_headers_move_only_orders_with_several_customers(spark):
    lines = staged_lines(spark)
    customers = lines.select("customer_id").distinct().withColumn("customer_key", F.crc32("customer_id"))
    headers = headers_from_pairs(order_pairs(order_candidates(lines)), customers)
    assert "LeftAnti" in plan_of(headers) and headers.count() == 20


def moves_in(df) -> int:
    return len(re.findall(r"Exchange \w+partitioning", df._jdf.queryExecution().executedPlan().toString()))


def test_order_lines_are_moved_once(spark):
    assert moves_in(order_pairs(order_candidates(staged_lines(spark)))) == 1


def test_customer_lines_are_moved_once(spark):
    assert moves_in(customer_loads(staged_lines(spark))) == 1


@pytest.mark.parametrize("kind", ["int", "long", "string"])
def test_repeated_keys_are_counted_exactly(spark, kind):
    keys = [-17, -17, -16, -1, 0, 15, 16, 16, 16, 31, 2**31 - 1, None, None]
    df = spark.createDataFrame([(k,) for k in keys], "k long").select(F.col("k").cast(kind))
    assert duplicate_rows(df, "t", "k").collect() == [("t", "unique:k", 5)]
    assert duplicate_rows(df.limit(0), "t", "k").first().violations == 0


def test_unique_check_moves_fewer_rows_than_keys(spark):
    plan = duplicate_rows(spark.range(1000), "t", "id")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan and "hashpartitioning(id" not in plan
