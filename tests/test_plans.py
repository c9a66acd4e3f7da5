"""Physical-plan guards: reports stay JVM-side, never move un-aggregated
fact-sized input through a single partition, and read only the columns they
need."""

from __future__ import annotations

import re

import pytest

from martloom import jobs
from martloom.plans.reference_sql import STAR_REPORT_SQL
from martloom.plans.report_sql import REPORT_SQL

LOADS = {"normalize_sales", "build_warehouse"}
REPORTS = sorted((set(STAR_REPORT_SQL) | set(REPORT_SQL)) - LOADS - {n for n in REPORT_SQL if n.startswith("stream_")})


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _subtrees(plan: str, marker: str):
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if marker in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            sub = []
            for nxt in lines[i + 1 :]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                sub.append(nxt)
            yield sub


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    for sub in _subtrees(plan, "Exchange SinglePartition"):
        # Whatever reaches one partition must already be aggregated.
        assert any("Aggregate" in line for line in sub), "\n".join(sub)


def test_fact_scan_is_pruned(spark, data_root):
    plan = _plan(jobs.rollup_year_month(spark, f"{data_root}/sf0.01"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s.count(":") <= 2 for s in schemas), schemas


@pytest.mark.parametrize("name", ["top_products_per_category", "top_categories_per_segment"])
def test_top_k_trims_before_the_shuffle(spark, data_root, name):
    """A rank filter plans as a partial WindowGroupLimit below the exchange
    (a hot category is cut to its top rows in every task) and a final one
    above it."""
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert plan.count("WindowGroupLimit") >= 2
