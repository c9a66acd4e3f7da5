"""Operator invariants on small frames built here, odd rows included."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from martloom.functions.clean import blank_to_null, id_key, parse_date, parse_money, strip_spaces
from martloom.functions.dates import date_key, iso_weekday
from martloom.operators.aggregates import ordered_running, rollup_with_total
from martloom.operators.keys import assign_dense_keys, insert_if_absent, lowest_per_key, upsert_by_key


def test_dense_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    expected = {r.k: r.n for r in df.select("k", F.row_number().over(Window.orderBy("k")).alias("n")).collect()}
    for parts in (1, 3, 16):
        got = {r.k: r.key for r in assign_dense_keys(df.repartition(parts), ["k"], "key", num_partitions=parts).collect()}
        assert got == expected


def test_dense_keys_continue_after_offset(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    assert [r.key for r in assign_dense_keys(df, ["k"], "key", start_after=10).orderBy("k").collect()] == [11, 12, 13]


def test_dense_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert assign_dense_keys(df, ["k"], "key").count() == 0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(0, 3))), min_size=1, max_size=20))
def test_lowest_per_key_orders_nulls_last(spark, rows):
    df = spark.createDataFrame(rows, "k string, x int, y int")
    got = {r.k: (r.x, r.y) for r in lowest_per_key(df, ["k"], ["x", "y"], ["x", "y"]).collect()}

    def rank(v):
        return (v is None, v if v is not None else 0)

    expected = {}
    for k, x, y in rows:
        cur = expected.get(k)
        if cur is None or (rank(x), rank(y)) < (rank(cur[0]), rank(cur[1])):
            expected[k] = (x, y)
    assert got == expected


def test_upsert_keeps_keys_overwrites_with_nulls_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "A", "x"), (5, "B", "y")], "sk long, id string, v string")
    source = spark.createDataFrame([("B", None), ("D", "d"), ("C", "c")], "id string, v string")
    once = upsert_by_key(target, source, "id", "sk", ["v"])
    rows = {r.id: (r.sk, r.v) for r in once.collect()}
    assert rows == {"A": (1, "x"), "B": (5, None), "C": (6, "c"), "D": (7, "d")}
    twice = upsert_by_key(once, source, "id", "sk", ["v"])
    assert {r.id: (r.sk, r.v) for r in twice.collect()} == rows


def test_insert_if_absent_never_changes_existing(spark):
    target = spark.createDataFrame([(3, "O-1", "old")], "sk long, id string, v string")
    cands = spark.createDataFrame([("O-1", "new"), ("O-0", "z")], "id string, v string")
    out = {r.id: (r.sk, r.v) for r in insert_if_absent(target, cands, "id", "sk").collect()}
    assert out == {"O-1": (3, "old"), "O-0": (4, "z")}


def test_cleaning_functions(spark):
    # Made-up dirty values: padding with spaces, tabs and a no-break space.
    df = spark.createDataFrame([("  C - 1\t",), (" X-1",), ("   ",), (None,)], "s string")
    rows = df.select(strip_spaces("s").alias("t"), blank_to_null("s").alias("b"), id_key("s").alias("k")).collect()
    assert [r.t for r in rows] == ["C - 1\t", " X-1", "", None]
    assert [r.b for r in rows] == ["C - 1\t", " X-1", None, None]
    assert [r.k for r in rows] == ["C-1", " X-1", "", None]


def test_date_and_money_parsing(spark):
    df = spark.createDataFrame(
        [("2024-02-29", "100.004"), ("1/5/2024", "99.995"), ("01/05/2024", "20.125"), ("15/04/2018", "abc"), ("2/30/2024", "1.234,50"), ("not-a-date", "$12.00")],
        "d string, m string",
    )
    rows = df.select(parse_date("d").alias("d"), parse_money("m").cast("string").alias("m")).collect()
    assert [r.d for r in rows] == [dt.date(2024, 2, 29), dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None]
    assert [r.m for r in rows] == ["100.00", "100.00", "20.13", None, None, None]


def test_calendar_keys(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 3),), (dt.date(2024, 3, 4),), (None,)], "d date")
    rows = df.select(date_key("d").alias("k"), iso_weekday("d").alias("w")).collect()
    assert [(r.k, r.w) for r in rows] == [(20240303, 7), (20240304, 1), (None, None)]


def test_rollup_with_total_on_empty_input_gives_one_row(spark):
    df = spark.createDataFrame([], "year int, month int, total_sales decimal(24,2)")
    rows = rollup_with_total(df, ["year", "month"]).collect()
    assert [(r.year, r.month, r.total_sales, r.grouping_id) for r in rows] == [(None, None, None, 3)]


def test_ordered_running_matches_window(spark):
    df = spark.range(0, 300).select(F.col("id").alias("k"), ((F.col("id") * 37) % 11).alias("v"))
    got = {r.k: (r.position, r.running) for r in ordered_running(df, [F.col("v").desc(), F.col("k").asc()], "v", num_partitions=5).collect()}
    w = Window.orderBy(F.col("v").desc(), F.col("k").asc())
    exp = {
        r.k: (r.p, r.s)
        for r in df.select("k", F.row_number().over(w).alias("p"), F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s")).collect()
    }
    assert got == exp
