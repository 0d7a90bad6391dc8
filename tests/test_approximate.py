"""The approximate distinct count stays within 2% of the exact count."""

from __future__ import annotations

import pytest

from dentlake import jobs
from dentlake.operators import audits, cleaning

from conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimate_is_within_two_percent(spark, folder):
    raw = jobs.raw_rows(spark, data_dir(folder))
    row = audits.approx_duplicate_audit(raw).collect()[0]
    exact = cleaning.distinct_rows(raw).count()
    assert row.rows_read == raw.count()
    assert abs(row.approx_distinct_rows - exact) / exact < 0.02
