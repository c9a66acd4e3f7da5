"""Landing files of every condition; all contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import uuid
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martloom.session import new_work_dir
from martloom.sources.landing import FaultyFile, read_records, stage_landing_files
from martloom.sources.staging import StagingArea

HEAD = "Order ID,Order Date,Ship Date,Sales,Product Name"
GOOD = f"{HEAD}\r\nO1,1/2/2024,2024-01-05,10.005,\"a \"\"b\"\"\nc\"\r\n\r\nO2,31/12/2024,NA,NA,x\r\n"


def archive(members: dict[str, str | bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return out.getvalue()


def damaged(data: bytes) -> bytes:
    at = data.index(b"Order ID") if b"Order ID" in data else 60
    return data[:at] + bytes(b ^ 0xFF for b in data[at : at + 30]) + data[at + 30 :]


def locked(data: bytes) -> bytes:
    """Mark every member as encrypted."""
    out = bytearray(data)
    for mark, at in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        k = out.find(mark)
        while k >= 0:
            out[k + at] |= 1
            k = out.find(mark, k + 4)
    return bytes(out)


ZIP = archive({"README.txt": "x" * 5000, "in/data.CSV": GOOD})
FILES = {
    "good.csv": (GOOD.encode(), "staged", 2, 1, "10.01"),
    "bom.csv": (b"\xef\xbb\xbf" + ('"Order ID"' + GOOD[8:]).encode(), "staged", 2, 1, "10.01"),
    "blank lines.csv": (("\n\n" + GOOD + "\n\n").encode(), "staged", 2, 1, "10.01"),
    "no end of line.csv": (GOOD.rstrip().encode(), "staged", 2, 1, "10.01"),
    "header only.csv": (HEAD.encode(), "staged", 0, 0, "0.00"),
    "short record.csv": (f"{HEAD}\nO1,1/2/2024\n".encode(), "staged", 1, 0, "0.00"),
    "no sales.csv": (b"Order ID,Order Date\nO1,never\n", "staged", 1, 1, "0.00"),
    "long name.csv": (f"{HEAD}\nO1,,,1,{'n' * 300_000}\n".encode(), "staged", 1, 0, "1.00"),
    "quote inside.csv": (f'{HEAD}\nO1,,,1,5" pipe\nO2,,,2,x"y"z\n'.encode(), "staged", 2, 0, "3.00"),
    "sentinel.csv": (b"end,end\nend,end\nend,end", "staged", 2, 0, "0.00"),
    "good.ZIP": (ZIP, "staged", 2, 1, "10.01"),
    "empty.csv": (b"", "no_header", None, None, None),
    "only lines.csv": (b"\r\n\n\n", "no_header", None, None, None),
    "latin.csv": (f"{HEAD}\nO1,,,1,café".encode("latin-1"), "not_utf8", None, None, None),
    "open quote.csv": (f'{HEAD}\nO1,,,1,"cut off\nO2,,,1,x\n'.encode(), "broken_csv", None, None, None),
    "open at end.csv": (f'{HEAD}\nO1,,,1,"'.encode(), "broken_csv", None, None, None),
    "open header.csv": (b'"', "broken_csv", None, None, None),
    "too long.csv": (f"{HEAD}\nO1,,,1,x,extra\nO2,,,abc,x\n".encode(), "broken_csv", None, None, None),
    "amount.csv": (f"{HEAD}\nO1,,,$12.00,x\nO2,,,1,x\n".encode(), "bad_amount", None, None, None),
    "no zip.zip": (b"PK not really", "damaged_archive", None, None, None),
    "cut.zip": (ZIP[:-40], "damaged_archive", None, None, None),
    "damaged.zip": (damaged(archive({"a.csv": GOOD * 50})), "damaged_archive", None, None, None),
    "locked.zip": (locked(ZIP), "damaged_archive", None, None, None),
    "no member.zip": (archive({"README.txt": "x"}), "no_csv_member", None, None, None),
    "latin.zip": (archive({"a.csv": "é".encode("latin-1")}), "not_utf8", None, None, None),
    "empty member.zip": (archive({"a.csv": ""}), "no_header", None, None, None),
}


def frame(spark, names):
    rows = [(n, dt.datetime(2024, 1, 1 + k), bytearray(FILES[n][0])) for k, n in enumerate(names)]
    return spark.createDataFrame(rows, "path string, landed_at timestamp_ntz, content binary")


def test_every_outcome_and_restart(spark):
    area = StagingArea(spark, new_work_dir(spark, f"landing-{uuid.uuid4().hex[:6]}"))
    names = list(FILES)
    # The second run meets the files of the first again, beside new ones.
    for seen in (names[::2], names, names):
        files = frame(spark, seen)
        stage_landing_files(area, files, F.localtimestamp())
        found = {r.path: (r.outcome, r.record_count, r.unparsed_dates, r.sales_sum) for r in area.report_on(files, "path").collect()}
        assert found == {n: (*FILES[n][1:4], None if FILES[n][4] is None else Decimal(FILES[n][4])) for n in seen}
    sound = {n: f[2] for n, f in FILES.items() if f[1] == "staged"}
    lines = area.lines.read().groupBy("source_name").agg(F.count("*").alias("n"), F.count_distinct("batch_id").alias("batches")).collect()
    assert {r.source_name: (r.n, r.batches) for r in lines} == {n: (k, 1) for n, k in sound.items() if k}
    assert {r.source_name: r.reason for r in area.quarantine.read().collect()} == {n: f[1] for n, f in FILES.items() if f[1] != "staged"}


def test_records_keep_fields_whole():
    first, second = read_records(GOOD)
    assert first[1] == "O1" and first[16] == 'a "b"\nc' and second[2] == "31/12/2024"
    with pytest.raises(FaultyFile, match="no_header"):
        list(read_records(""))
