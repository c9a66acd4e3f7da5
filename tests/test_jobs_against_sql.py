"""Staging profiles, master maintenance, replays and exact stream results
against their reference SQL, on the clean and the odd data."""

from __future__ import annotations

import pytest

from martloom import jobs
from martloom.plans.report_sql import REPORT_SQL

from compare import assert_same

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, path), path, REPORT_SQL[name])
