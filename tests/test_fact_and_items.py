"""Fact and item tables against reference SQL (ids aside), and their ids
are unique."""

from __future__ import annotations

import pytest

from martloom import jobs
from martloom.plans.reference_sql import FACT_SALES_WITHOUT_ID_SQL, ORDER_ITEMS_WITHOUT_ID_SQL

from compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_sales(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    fact = jobs.fact_sales(spark, path)
    assert_same(fact, path, FACT_SALES_WITHOUT_ID_SQL, ignore=("fact_id",))
    assert fact.select("fact_id").distinct().count() == fact.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_items(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    items = jobs.normalize_order_items(spark, path)
    assert_same(items, path, ORDER_ITEMS_WITHOUT_ID_SQL, ignore=("item_key",))
    assert items.select("item_key").distinct().count() == items.count()
