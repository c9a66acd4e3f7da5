"""Every load and star report against its reference SQL, on the clean and
the odd data (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from martloom import jobs
from martloom.plans.reference_sql import STAR_REPORT_SQL

from compare import assert_same

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STAR_REPORT_SQL))
def test_report_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, path), path, STAR_REPORT_SQL[name])
