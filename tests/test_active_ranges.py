"""Active devices for any range of dates, estimated from stored daily summaries."""

from __future__ import annotations

import os

import pytest

from playlytics import jobs
from playlytics.plans import active_ranges
from playlytics.plans.prepare import prepare_sessions
from tests.conftest import data_root, duck


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_every_range_is_within_five_percent(spark, odd_dir, which):
    root = odd_dir if which == "odd" else os.path.join(data_root(), which)
    found = jobs.active_users_any_range(spark, root).collect()
    exact = {r[:3]: r[3] for r in duck(root, active_ranges.ACTIVE_IN_EVERY_RANGE_SQL)[1]}
    assert len(found) == len(exact)
    for r in found:
        assert r["active_estimate"] == pytest.approx(exact[r["country"], r["start_date"], r["end_date"]], rel=0.05)


def test_one_range_from_the_summaries(spark, odd_dir):
    t = jobs._tables(spark, odd_dir)
    summaries = active_ranges.daily_summaries(prepare_sessions(t.sessions), t.users)
    found = {r["country"]: r["active_estimate"] for r in active_ranges.active_between(summaries, "2016-03-10", "2016-04-02").collect()}
    _, exact = duck(odd_dir, f"SELECT country, active FROM ({active_ranges.ACTIVE_IN_EVERY_RANGE_SQL}) WHERE start_date = '2016-03-10' AND end_date = '2016-04-02'")
    assert found == pytest.approx(dict(exact), rel=0.05)
