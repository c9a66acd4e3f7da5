"""Reading CSV files and ZIP archives from storage: the same records as the
drop tables they came from."""

from __future__ import annotations

import os
import tempfile

import duckdb

from martloom import jobs
from martloom.sources.files import read_csv, read_zipped_csv
from martloom.operators.projections import rename_columns, report_order, require_not_null, with_defaults
from pyspark.sql import functions as F


def test_csv_and_zip_files_match_drop_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="files-")
    for name, _arrived, content in duckdb.sql(f"SELECT * FROM read_parquet('{folder}/csv_drops.parquet')").fetchall():
        with open(os.path.join(out, os.path.basename(name)), "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    zdir = tempfile.mkdtemp(prefix="zips-")
    for name, _arrived, content in duckdb.sql(f"SELECT * FROM read_parquet('{folder}/zip_drops.parquet')").fetchall():
        with open(os.path.join(zdir, os.path.basename(name)), "wb") as fh:
            fh.write(content)
    cols = ["record_no", "order_id", "order_date", "sales"]
    accepted, rejected = read_csv(spark, f"{out}/*.csv")
    from_files = sorted(map(tuple, accepted.select(F.regexp_extract("file_name", r"([^/]+)$", 1), *cols).collect()), key=str)
    from_table = sorted(
        map(tuple, jobs.ingest_csv_drops(spark, folder).select(F.regexp_extract("file_name", r"([^/]+)$", 1), *cols).collect()), key=str
    )
    assert from_files == from_table and rejected.count() >= 0
    zaccepted, _ = read_zipped_csv(spark, f"{zdir}/*.zip")
    assert zaccepted.count() == jobs.ingest_zip_drops(spark, folder).count()


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, None), (2, "b"), (None, "c")], "a int, b string")
    assert rename_columns(df, {"a": "x", "zz": "y"}).columns == ["x", "b"]
    assert require_not_null(df, ["a", "b"]).count() == 1
    assert with_defaults(df, {"b": F.lit("d"), "q": F.lit(1)}).where("q = 1 AND b IS NULL").count() == 1
    assert [r.a for r in report_order(df, ["a"]).collect()] == [1, 2, None]
