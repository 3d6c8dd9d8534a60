"""Day-N retention and install-cohort lifetime value on small hand-made
logs, checked against values worked out by hand."""

from __future__ import annotations

import datetime as dt

from playlytics.plans import monetization, prepare

USERS = "udid string, install_date string, lang string, country string, hw_ver string, os_ver string"
SESSIONS = "udid string, ts string, date string, session_num bigint, last_session_termination_type string"
IAPS = "udid string, ts string, date string, prod_name string, prod_type string, rev bigint"


def _users(spark):
    return spark.createDataFrame(
        [
            ("A", "3/1/16", "en", "US", "iPhone7,2", "9.2"),
            ("A", "3/1/16", "en", "US", "iPhone7,2", "9.2"),  # delivered twice
            ("B", "3/1/16", "fr", "FR", "iPad4,1", "9.1"),
            ("C", "3/2/16", "en", "GB", "iPhone8,1", None),
            ("D", "NA", "en", "US", "iPhone8,1", "9.3"),  # unparsable install date
        ],
        USERS,
    )


def test_install_cohort_ltv_accumulates_revenue_per_install(spark):
    iaps = spark.createDataFrame(
        [
            ("A", "3/1/16 10:00", "3/1/16", "gems_1", "gems", 100),
            ("A", "3/4/16 10:00", "3/4/16", "gems_1", "gems", 200),
            ("B", "2/28/16 10:00", "2/28/16", "gems_1", "gems", 50),  # before install: day 0
            ("C", "3/5/16 10:00", "3/5/16", "gems_1", "gems", 400),
            ("A", "5/1/16 10:00", "5/1/16", "gems_1", "gems", 999),  # past the horizon
            ("E", "3/2/16 10:00", "3/2/16", "gems_1", "gems", 70),  # unknown device
            ("B", "3/3/16 10:00", "NA", "gems_1", "gems", 30),  # unparsable date
        ],
        IAPS,
    )
    typed = prepare.prepare_purchases(iaps)
    # The log ends on 3/20; the purchase of 5/1 is a stray one.
    sessions = prepare.prepare_sessions(spark.createDataFrame([("A", "3/20/16 10:00", "3/20/16", 1, None)], SESSIONS))
    curve = monetization.install_cohort_ltv(typed, _users(spark), sessions).collect()
    # A, B and C were installed in the week starting Monday 2016-02-29.
    week = [r for r in curve if r.install_week == dt.date(2016, 2, 29)]
    assert len(curve) == len(week) == 31
    by_day = {r.day: r for r in week}
    assert by_day[0].installs == 3
    assert (by_day[0].revenue, by_day[0].cumulative_revenue) == (150, 150)
    assert (by_day[3].revenue, by_day[3].cumulative_revenue) == (600, 750)
    assert by_day[30].cumulative_revenue == 750
    assert abs(by_day[30].ltv - 250.0) < 1e-9
    # Devices installed on Sunday 3/6 have been there for 14 days.
    assert all(r.complete == (r.day <= 14) for r in week)


def test_purchase_intervals_use_distinct_purchase_days(spark):
    iaps = spark.createDataFrame(
        [
            ("A", "3/1/16 10:00", "3/1/16", "iap_1_gems_1", "gems", 100),
            ("A", "3/1/16 11:00", "3/1/16", "iap_1_gems_1", "gems", 100),  # same day again
            ("A", "3/4/16 10:00", "3/4/16", "iap_1_gems_2", "gems", 200),
            ("A", "3/4/16 10:05", "3/4/16", "value_pack", "pack", 500),
            ("B", "3/2/16 10:00", "3/2/16", "iap_1_gems_1", "gems", 100),  # one purchase day only
            ("C", "3/1/16 10:00", "3/1/16", "iap_1_gems_1", "gems", 100),
            ("C", "3/5/16 10:00", "3/5/16", "iap_1_gems_1", "gems", 100),
            ("C", "3/9/16 10:00", "3/9/16", "iap_1_gems_2", "gems", 100),
            ("C", "3/7/16 10:00", "NA", "iap_1_gems_1", "gems", 100),  # unparsable date
        ],
        IAPS,
    )
    got = {
        (r.prod_names, r.interval_days): (r.purchases, r.buyers)
        for r in monetization.purchase_intervals(prepare.prepare_purchases(iaps)).collect()
    }
    assert got == {
        ("iap_1_gems", 3): (1, 1),
        ("value_pack_", 3): (1, 1),  # family: first three parts, the third empty
        ("iap_1_gems", 4): (2, 1),
    }
