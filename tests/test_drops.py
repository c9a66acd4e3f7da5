"""CSV and ZIP drops against a brute-force parser built on pandas."""

from __future__ import annotations

import duckdb
import pytest

from martloom import jobs

import brute

FOLDERS = ["sf0.01", "odd", "sf0.1"]
CSV_COLS = ["file_name", "record_no", *brute.COLUMNS]
ZIP_COLS = ["archive_name", "member_name", "record_no", *brute.COLUMNS]


def _rows(folder, table):
    return duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')").fetchall()


def _key(values):
    return tuple(str(v) if v is not None else None for v in values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_csv_drops_matches_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    expected = set()
    for name, _arrived, content in _rows(path, "csv_drops"):
        for r in brute.accepted_records(name, content):
            expected.add(_key([name, r["record_no"], *[r[c] for c in brute.COLUMNS]]))
    got = {_key(list(r)) for r in jobs.ingest_csv_drops(spark, path).select(*CSV_COLS).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_zip_drops_matches_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    expected = set()
    for name, _arrived, content in _rows(path, "zip_drops"):
        member, text = brute.chosen_member(content)
        if member is None:
            continue
        for r in brute.accepted_records(name, text):
            expected.add(_key([name, member, r["record_no"], *[r[c] for c in brute.COLUMNS]]))
    got = {_key(list(r)) for r in jobs.ingest_zip_drops(spark, path).select(*ZIP_COLS).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS[:2])
def test_unparsed_dates_report_matches_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    expected = {}
    import pandas as pd, io

    for name, _arrived, content in _rows(path, "csv_drops"):
        frame = pd.read_csv(io.StringIO(content), dtype=str, keep_default_na=False)
        frame.columns = [c.strip() for c in frame.columns]
        for header, col in (("Order Date", "order_date"), ("Ship Date", "ship_date")):
            if header not in frame.columns:
                continue
            failed = [v for v in frame[header] if brute.null(v) is not None and brute.date(v) is None]
            if failed:
                expected[(name, col)] = (len(failed), min(failed))
    got = {(r.file_name, r.column_name): (r.failed_count, r.example) for r in jobs.unparsed_dates_report(spark, path).collect()}
    assert got == expected


def test_stage_and_normalize_drops_counts(spark, data_root):
    path = f"{data_root}/sf0.01"
    staged = len(_rows(path, "sales_raw"))
    new = sum(len(brute.accepted_records(n, c)) for n, _a, c in _rows(path, "csv_drops"))
    counts = {r.table_name: r.row_count for r in jobs.stage_and_normalize_drops(spark, path).collect()}
    assert counts["staging"] == staged + new
    assert set(counts) == {"staging", "customers", "products", "orders", "order_items"}
    assert counts["order_items"] <= counts["staging"]
