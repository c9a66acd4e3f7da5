"""An 11-line CSV with every kind of dirt, taken from raw text through the
drop parser, staging, the operational load, the star and the reports."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martloom.plans import analytics as A
from martloom.plans.load import build_warehouse_from
from martloom.sources.drops import parse_csv_drops
from martloom.sources.staging import StagingArea

# Made-up order lines: padded and blank values, spaced ids, a quoted comma and
# doubled quotes, junk dates, a missing amount and missing ids.
GOLDEN = (
    "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,"
    "Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales\r\n"
    '1,O-1,12/30/2023,01/02/2024,Standard,C-1,Ana,Consumer,US,Austin,Texas,73301,Central,P-1,Furniture,Chairs,"Chair, 18"" seat",100.004\r\n'
    '2," O-1 ",12/30/2023,01/02/2024," Standard "," C - 1",Ana,Consumer,US,Boston,Massachusetts,02108,East," P -2",Technology,Phones,Phone,99.995\r\n'
    '3,O-2,01/15/2024,,"  ",C-2,Bo,Corporate,US,Reno,Nevada,,West,P-1,Furniture,Chairs,Armchair,50\r\n'
    '4,O-2,01/15/2024,,"  ",C-2,Bo,Corporate,US,Reno,Nevada,NA,West,P-1,Furniture,Chairs,Armchair,50\r\n'
    "5,O-3,03/01/2024,03/03/2024,First Class,C-2,Bo,Corporate,US,Reno,Nevada,,West,P-2,Technology,Phones,Phone,100\r\n"
    "6,O-3,03/01/2024,03/05/2024,First Class,C-2,Bo,Corporate,US,Reno,Nevada,,West,P-3,Office,Paper,Notepad,20.125\r\n"
    "7,O-3,not-a-date,03/03/2024,First Class,C-2,Bo,Corporate,US,Reno,Nevada,,West,P-3,Office,Paper,Notepad,\r\n"
    "8,O-4,not-a-date,03/09/2024,Freight,C-3,Cy,Consumer,US,Salem,Massachusetts,01970,East,P-4,Office,Pens,Pen,999\r\n"
    "9,O-5,03/02/2024,03/02/2024,Same Day,,Nobody,Consumer,US,Reno,Nevada,,West,P-1,Furniture,Chairs,Armchair,888\r\n"
    '10,O-6,03/02/2024,03/02/2024,Same Day,C-4,Di,"  ",US,Mesa,Arizona,85201,"  ",P-3,Office,Paper,Notepad,5\r\n'
    '11,O-6,03/02/2024,03/02/2024,Same Day,C-4,Di,"  ",US,Mesa,Arizona,85201,"  ",,Office,Paper,Notepad,777\r\n'
)


@pytest.fixture(scope="module")
def golden(spark):
    drops = spark.createDataFrame(
        [("golden.csv", dt.datetime(2024, 3, 10), GOLDEN)], "file_name string, arrived_at timestamp_ntz, content string"
    )
    accepted, rejected = parse_csv_drops(drops)
    root = tempfile.mkdtemp(prefix="golden-")
    area = StagingArea(spark, f"{root}/staging")
    area.stage(accepted, rejected, drops.select("file_name", "arrived_at"), "file_name", F.lit(dt.datetime(2024, 3, 10)).cast("timestamp_ntz"))
    staged = area.staged()
    return staged, build_warehouse_from(staged, f"{root}/warehouse")


def test_staging(golden):
    staged, _ = golden
    rows = staged.orderBy("row_id").collect()
    assert len(rows) == 11
    assert [r.sales for r in rows[:2]] == [Decimal("100.00"), Decimal("100.00")]
    assert rows[5].sales == Decimal("20.13")
    assert sum(r.sales for r in rows if r.sales is not None) == Decimal("3089.13")
    assert rows[0].product_name == 'Chair, 18" seat'
    assert rows[6].order_date is None and rows[6].sales is None


def test_customers_and_products(golden):
    _, wh = golden
    c = {r.customer_id: r for r in wh.oltp.customers.collect()}
    assert sorted(c) == ["C-1", "C-2", "C-3", "C-4"]
    assert (c["C-1"].city, c["C-1"].state, c["C-1"].postal_code, c["C-1"].region) == ("Boston", "Texas", "73301", "East")
    assert c["C-2"].postal_code is None and c["C-3"].postal_code == "01970"
    assert c["C-4"].segment is None and c["C-4"].region is None
    p = {r.product_id: r for r in wh.oltp.products.collect()}
    assert sorted(p) == ["P-1", "P-2", "P-3", "P-4"] and p["P-1"].product_name == 'Chair, 18" seat'


def test_orders_items_and_star(golden):
    _, wh = golden
    orders = {r.order_id: r for r in wh.oltp.orders.collect()}
    assert sorted(orders) == ["O-1", "O-2", "O-3", "O-6"]
    assert orders["O-3"].ship_date == dt.date(2024, 3, 3)
    facts = wh.star.fact.collect()
    assert len(facts) == 8 and sum(f.sales for f in facts) == Decimal("425.13")
    assert all(f.ship_date_sk is None and f.ship_mode_sk is None for f in facts if f.dd_order_id == "O-2")
    assert [r.ship_mode for r in wh.star.ship_modes.orderBy("ship_mode_sk").collect()] == ["First Class", "Same Day", "Standard"]
    days = wh.star.dates.orderBy("full_date").collect()
    assert len(days) == 65 and days[0].full_date == dt.date(2023, 12, 30)
    assert (days[-1].full_date, days[-1].day_of_week, days[-1].is_weekend) == (dt.date(2024, 3, 3), 7, True)


def test_reports(golden):
    _, wh = golden
    a6 = {(r.year, r.month, r.grouping_id): str(r.total_sales) for r in A.rollup_year_month(wh.star).collect()}
    assert a6 == {
        (2023, 12, 0): "200.00", (2023, None, 1): "200.00", (2024, 1, 0): "100.00", (2024, 3, 0): "125.13",
        (2024, None, 1): "225.13", (None, None, 3): "425.13",
    }
    a7 = {(r.region, r.segment, r.grouping_id): str(r.total_sales) for r in A.cube_region_segment(wh.star).collect()}
    assert a7[("West", "Corporate", 0)] == "220.13" and a7[(None, None, 0)] == "5.00" and a7[(None, None, 3)] == "425.13"
    w1 = {(r.year, r.category): r.sales_rank for r in A.rank_category_by_year(wh.star).collect()}
    assert w1 == {(2023, "Furniture"): 1, (2023, "Technology"): 1, (2024, "Furniture"): 1, (2024, "Technology"): 1, (2024, "Office"): 3}
    w3 = [(r.year, r.month, str(r.sales_change)) for r in A.month_over_month(wh.star).orderBy("year", "month").collect()]
    assert w3 == [(2023, 12, "None"), (2024, 1, "-100.00"), (2024, 3, "25.13")]
