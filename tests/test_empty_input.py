"""Every job on empty input tables: no failures, and the reports that must
still say something (grand totals) do."""

from __future__ import annotations

import inspect
import tempfile

import duckdb
import pytest

from martloom import jobs

TABLES = ["sales_raw", "csv_drops", "zip_drops", "customer_master", "product_master", "order_master", "order_deletions", "landing_files"]
JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters) == ["spark", "folder"]
)


@pytest.fixture(scope="module")
def empty_folder(data_root):
    folder = tempfile.mkdtemp(prefix="empty-")
    for t in TABLES:
        duckdb.sql(
            f"COPY (SELECT * FROM read_parquet('{data_root}/sf0.001/{t}.parquet') LIMIT 0) TO '{folder}/{t}.parquet' (FORMAT parquet)"
        )
    return folder


def test_every_job_runs_on_empty_tables(spark, empty_folder):
    assert len(JOBS) >= 70
    for name in JOBS:
        getattr(jobs, name)(spark, empty_folder).collect()


def test_rollups_report_one_total_row_on_empty_tables(spark, empty_folder):
    for name, gid in [("rollup_year_month", 3), ("cube_region_segment", 3), ("sales_by_quarter", 7), ("sales_by_geography", 7), ("sales_by_subcategory", 3)]:
        rows = getattr(jobs, name)(spark, empty_folder).collect()
        assert [(r.total_sales, r.grouping_id) for r in rows] == [(None, gid)], name
