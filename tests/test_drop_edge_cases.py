"""Drop parsing on edge cases the shipped tables lack; every file and archive
here is made up for the test."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from martloom.sources.drops import parse_csv_drops, parse_zip_drops

HEADER = "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales"
LINE = "1,O-1,1/2/2024,2024-01-05,Same Day,C-1,Ana,Consumer,US,Reno,Nevada,00501,West,P-1,Office,Paper,Pad,10.005"


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_zip_member_choice_and_rejections(spark):
    when = dt.datetime(2024, 1, 1)
    small = (HEADER + "\n" + LINE + "\n").encode()
    big = (HEADER + "\n" + LINE + "\n" + LINE.replace("1,O-1", "2,O-2", 1) + "\n").encode()
    archives = [
        ("no-csv.zip", when, _zip({"README.txt": b"made up"})),
        ("latin1.zip", when, _zip({"data.csv": (HEADER + "\n" + LINE.replace("Ana", "Ana\xe9") + "\n").encode("latin-1")})),
        ("bad-amount.zip", when, _zip({"a.csv": (HEADER + "\n" + LINE.replace("10.005", '"1.234,50"') + "\n").encode()})),
        ("nested.zip", when, _zip({"README.txt": b"x", "b.csv": small, "sub/A.CSV": big, "sub/Z.csv": big})),
        ("not-a-zip.zip", when, b"plain bytes"),
    ]
    drops = spark.createDataFrame(archives, "archive_name string, arrived_at timestamp_ntz, content binary")
    accepted, rejected = parse_zip_drops(drops)
    reasons = {r.archive_name: r.reason for r in rejected.collect()}
    assert set(reasons) == {"no-csv.zip", "latin1.zip", "bad-amount.zip", "not-a-zip.zip"}
    rows = accepted.collect()
    # Largest .csv member (any case, folders included), ties to the smallest name.
    assert {(r.archive_name, r.member_name) for r in rows} == {("nested.zip", "sub/A.CSV")}
    assert sorted(r.record_no for r in rows) == [1, 2]


def test_csv_with_bom_blank_lines_and_missing_columns(spark):
    when = dt.datetime(2024, 1, 1)
    no_sales_header = HEADER.replace(",Sales", "")
    no_sales_line = LINE.rsplit(",", 1)[0]
    files = [
        ("bom.csv", when, "﻿" + HEADER + "\r\n" + LINE + "\r\n\r\n" + LINE.replace("1,O-1", "2,O-2", 1) + "\r\n"),
        ("no-sales.csv", when, no_sales_header + "\n" + no_sales_line + "\n"),
        ("quoted.csv", when, HEADER + '\n1,O-9,2024-02-30,13/01/2024,"Same\nDay",C-9,"Bo ""B"", Jr",NA,US,Reno,NV,,West,P-9,Office,Paper,"Pad, 2""",#N/A\n'),
    ]
    drops = spark.createDataFrame(files, "file_name string, arrived_at timestamp_ntz, content string")
    accepted, rejected = parse_csv_drops(drops)
    assert rejected.count() == 0
    got = {(r.file_name, r.record_no): r for r in accepted.collect()}
    assert sorted(got) == [("bom.csv", 1), ("bom.csv", 2), ("no-sales.csv", 1), ("quoted.csv", 1)]
    assert got[("bom.csv", 1)].row_id == 1 and str(got[("bom.csv", 1)].sales) == "10.01"
    assert got[("bom.csv", 1)].order_date == dt.date(2024, 1, 2) and got[("bom.csv", 1)].postal_code == "00501"
    assert got[("no-sales.csv", 1)].sales is None
    q = got[("quoted.csv", 1)]
    assert (q.order_date, q.ship_date, q.ship_mode, q.customer_name, q.segment, q.product_name, q.sales) == (
        None, None, "Same\nDay", 'Bo "B", Jr', None, 'Pad, 2"', None
    )
    assert q.postal_code is None
