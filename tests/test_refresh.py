"""Published state between runs: the warehouse follows its input, masters build on their last version."""

from __future__ import annotations

import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from martloom import jobs
from martloom.operators.quality import IntegrityError
from martloom.plans import incremental, load
from martloom.plans.masters import publish_masters
from martloom.plans.reference_sql import STAR_CTES
from martloom.sources.tables import VersionedTables

from compare import as_multiset


@pytest.fixture
def folder(data_root, tmp_path):
    """A data folder of its own, with the staged lines as a folder of files."""
    for name in ("customer_master", "product_master", "order_master", "csv_drops", "zip_drops"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_warehouse_follows_new_batches(spark, data_root, folder):
    staged = load.read_table(spark, f"{data_root}/sf0.001", "sales_raw")
    middle = staged.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    staged.where(F.col("batch_id") <= middle).write.parquet(f"{folder}/sales_raw.parquet")
    first = load.warehouse_for(spark, folder)
    load._KNOWN.clear()  # as in another application
    again = load.warehouse_for(spark, folder)
    assert again.star.version == first.star.version
    staged.where(F.col("batch_id") > middle).write.mode("append").parquet(f"{folder}/sales_raw.parquet")
    refreshed = load.warehouse_for(spark, folder)
    assert refreshed.star.version > first.star.version
    assert refreshed.star.fact.count() == jobs.fact_sales(spark, f"{data_root}/sf0.001").count() > first.star.fact.count()


def test_load_report_and_load_time(spark, data_root):
    warehouse = load.warehouse_for(spark, f"{data_root}/odd")
    lines = load.read_table(spark, f"{data_root}/odd", "sales_raw")
    report = {(r.table_name, r.reason): r.lines for r in warehouse.oltp_store.read("load_report").collect()}
    assert sum(n for (table, _), n in report.items() if table == "order_items") == lines.count() - warehouse.oltp.order_items.count()
    assert report["orders", "no_order_id"] == lines.where("order_id is null").count()
    assert report["orders", "no_order_date"] == lines.where("order_id is not null and order_date is null").count()
    assert warehouse.oltp.orders.where("created_at is null").count() == 0


def test_second_order_load_adds_nothing(spark, data_root, folder):
    shutil.copy(f"{data_root}/sf0.001/sales_raw.parquet", f"{folder}/sales_raw.parquet")
    first = as_multiset(jobs.insert_new_orders(spark, folder).collect())
    store = jobs._master_store(spark, folder, "order_master", "customer_master")
    stamps = as_multiset(store.read("order_master").select("order_key", "created_at").collect())
    assert as_multiset(jobs.insert_new_orders(spark, folder).collect()) == first
    assert as_multiset(store.read("order_master").select("order_key", "created_at").collect()) == stamps


def test_broken_master_is_refused(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    rows = [(1, "A"), (2, "A")]
    version = store.write({"customer_master": spark.createDataFrame(rows, "customer_key long, customer_id string")})
    with pytest.raises(IntegrityError, match="unique:customer_id"):
        publish_masters(store, version, ["customer_master"])
    assert store.latest() is None


def test_changed_months_match_sql(spark, data_root):
    path = f"{data_root}/sf0.01"
    con = duckdb.connect()
    source = f"SELECT * FROM read_parquet('{path}/sales_raw.parquet')"
    months = []
    for lines in (f"{source} WHERE loaded_at <= (SELECT max(loaded_at) - INTERVAL 30 DAY FROM ({source}))", source):
        con.execute(f"CREATE OR REPLACE VIEW sales_raw AS {lines}")
        months.append({r[:2]: r[2:] for r in con.execute(f"WITH {STAR_CTES} SELECT year, month, count(*), sum(sales) FROM f GROUP BY 1, 2").fetchall()})
    before, after = months
    changed = {k: (*before.get(k, (0, 0)), *after.get(k, (0, 0))) for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    got = {(r.year, r.month): tuple(r)[2:] for r in jobs.refresh_star_with_new_batches(spark, path).collect()}
    assert got == changed and changed


def test_streamed_drops_equal_the_batch_ingest(spark, data_root, folder):
    shutil.copy(f"{data_root}/sf0.001/sales_raw.parquet", f"{folder}/sales_raw.parquet")
    for kind, batch, stream in (("csv", jobs.ingest_csv_drops, jobs.stream_ingest_csv_drops), ("zip", jobs.ingest_zip_drops, jobs.stream_ingest_zip_drops)):
        expected = batch(spark, f"{data_root}/sf0.001")
        live = f"{folder}/live-{kind}"
        drops = load.read_table(spark, folder, f"{kind}_drops").repartition(3)
        shutil.copytree(folder, live, ignore=lambda *_: [f"live-{kind}", "live-csv", f"{kind}_drops.parquet"])
        half = F.pmod(F.xxhash64("arrived_at"), F.lit(2))
        for part in (0, 1):  # the second trigger resumes from the first one's progress
            drops.where(half == part).write.mode("append").parquet(f"{live}/{kind}_drops.parquet")
            got = stream(spark, live)
        assert as_multiset(got.collect()) == as_multiset(expected.select(*got.columns).collect())


def test_orders_and_customers_share_their_keys(spark, data_root, folder):
    """Both master jobs run in turn while lines arrive; every order points to its own customer."""
    staged = load.read_table(spark, f"{data_root}/sf0.001", "sales_raw")
    part = F.pmod(F.xxhash64("customer_id"), F.lit(3))
    for k in range(3):
        staged.where(F.coalesce(part, F.lit(0)) == k).write.mode("append").parquet(f"{folder}/sales_raw.parquet")
        first, second = (jobs.upsert_customer_master, jobs.insert_new_orders)[:: 1 if k % 2 else -1]
        made = {f: f(spark, folder) for f in (first, second)}
    customers = made[jobs.upsert_customer_master]
    assert as_multiset(jobs.upsert_customer_master(spark, folder).collect()) == as_multiset(customers.collect())
    known = load.read_table(spark, folder, "order_master").select("order_id")
    new = made[jobs.insert_new_orders].join(known, "order_id", "left_anti").join(customers, "customer_key", "left")
    own = staged.select(F.trim("order_id").alias("order_id"), F.regexp_replace("customer_id", "[ \\t\\n\\r\\x0B\\f]", "").alias("customer_id")).distinct()
    assert new.count() > 0 and new.join(own, ["order_id", "customer_id"], "left_anti").isEmpty()


def test_replay_resumes_and_adds_items_once(spark, data_root, folder):
    staged = load.read_table(spark, f"{data_root}/odd", "sales_raw")
    middle = staged.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    for lines in (staged.where(F.col("batch_id") <= middle), staged.where(F.col("batch_id") > middle)):
        lines.write.mode("append").parquet(f"{folder}/sales_raw.parquet")
        found = jobs.replay_batches_in_order(spark, folder)
    assert as_multiset(found.collect()) == as_multiset(incremental.replay_orders(staged).collect())
    loader = incremental.IncrementalLoader(spark, jobs.state_dir(spark, "replay", folder))
    items = loader.order_items().count()
    jobs.replay_batches_in_order(spark, folder)
    assert items == loader.order_items().count() > 0
