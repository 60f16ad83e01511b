"""Every job with reference SQL returns exactly the rows its SQL states (sf0.01)."""

from __future__ import annotations

import pytest

from millpulse import jobs
from millpulse.streaming import jobs as live_jobs
from millpulse.operators.sql import available, reference_sql

from conftest import assert_same_rows

# Jobs whose row order is part of the result.
ORDERED = {"list_equipment", "sensor_history", "status_history", "named_status_history",
           "readings_in_window"}


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(name, spark, sf001, duck):
    job = getattr(jobs, name, None) or getattr(live_jobs, name)
    assert_same_rows(job(spark, sf001), reference_sql(name), duck, ordered=name in ORDERED)
