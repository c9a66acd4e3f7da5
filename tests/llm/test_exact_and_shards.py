"""Exact de-duplication and sharding on small made-up tables."""

from __future__ import annotations

import re
from collections import defaultdict

import duckdb
import pytest

from martloom.llm.exact_dedup import COPY_GROUPS_SQL, copy_groups, drop_copies
from martloom.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, kept string"
# A third of the rows are copies of one text; others are null, empty, long or differ in white space alone.
ROWS = [(k, "one  text\tof many", "x") for k in range(90)] + [
    (100, None, None), (101, "", "x"), (102, " ", "x"), (103, "\n\n", "x"), (None, "lonely", "x"), (None, None, "x"),
    (104, "é" * 50_000, "x"), (105, "one text of many", "x"), (106, "One text of many", "x"), (107, "a b", "x"), (108, "a b", "x"),
] + [(200 + k, f"text {k % 60}", "x") for k in range(120)]


def brute(rows):
    groups = defaultdict(list)
    for key, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(key)
    return groups


def test_copy_groups_match_brute_force(spark):
    found = copy_groups(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert len(found) == len(ROWS)
    expected = {}
    for keys in brute(ROWS).values():
        least = min((k for k in keys if k is not None), default=None)
        for k in keys:
            if k is not None:
                expected[k] = (least, len(keys), k == least)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found if r.doc_id is not None} == expected
    assert sum(r.kept for r in found) == len(brute(ROWS))


def test_copy_groups_match_sql(spark, data_root):
    docs = duckdb.connect()
    docs.sql(f"CREATE VIEW documents AS FROM '{data_root}/sf0.001/documents.parquet'")
    expected = sorted(docs.sql(COPY_GROUPS_SQL).fetchall())
    assert sorted(map(tuple, copy_groups(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")).collect())) == expected


def test_drop_copies_keeps_columns_and_one_row_per_text(spark):
    kept = drop_copies(spark.createDataFrame(ROWS, SCHEMA))
    assert kept.columns == ["doc_id", "text", "kept"]
    assert kept.count() == len(brute(ROWS))
    repeated = spark.createDataFrame([(1, "a", "x")] * 5, SCHEMA)
    assert drop_copies(repeated).count() == 1
    assert drop_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    assert copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("shards", [1, 5, 24])
def test_shards_hold_near_equal_bytes(spark, shards):
    rows = [(k, "same text" if k % 3 else f"text {k} " * (k % 7), "x") for k in range(3000)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, Size string"), shards).collect()
    assert sorted(r.doc_id for r in placed) == list(range(3000))
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in placed:
        assert r["size"] == len(rows[r.doc_id][1].encode()) + 8
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == shards and max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in placed)


def test_sharding_odd_rows(spark):
    rows = [(None, None), (None, None), (1, ""), (1, ""), (2, "é" * 100_000)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    assert len(placed) == 5 and {r["size"] for r in placed} == {8, 200_008}
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string"), 3).count() == 0
