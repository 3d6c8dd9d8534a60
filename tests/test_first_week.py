"""The first-week table brings all events to their device in one join."""

from __future__ import annotations

from playlytics.plans.models import first_week_features


def test_events_meet_their_device_in_one_join(spark):
    # Made-up devices and events.
    users = spark.createDataFrame([("a", "3/1/16", "en", "US", "iPad4,1", "9.2"), ("b", "3/1/16", "en", "US", "iPad4,1", "9.2"), ("c", "3/1/16", "en", "US", "iPad4,1", "9.2")],
                                  "udid string, install_date string, lang string, country string, hw_ver string, os_ver string")
    sessions = spark.createDataFrame([("a", "3/2/16"), ("a", "3/2/16"), ("a", "3/9/16"), (None, "3/2/16")], "udid string, date string")
    iaps = spark.createDataFrame([("a", "3/8/16"), ("b", "3/7/16")], "udid string, date string")
    spend = spark.createDataFrame([("a", "3/2/16", "x", 2, "premiumChoice", 5), ("a", "3/3/16", "x", 99, "earn", -7), ("a", "3/3/16", None, 1, "earn", -1)],
                                  "udid string, date string, story string, chapter long, spendtype string, amount long")
    table = first_week_features(users, sessions, iaps, spend)
    assert table._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    rows = {r["udid"]: r for r in table.collect()}
    assert set(rows) == {"a", "c"}
    a = rows["a"]
    assert (a["sessions_w1"], a["active_days_w1"], a["first_session_lag"], a["spend_events_w1"], a["gems_earned_w1"]) == (2, 1, 1, 3, 8)
    assert (a["gems_spent_w1"], a["premium_choices_w1"], a["max_chapter_w1"], a["stories_w1"], a["label"]) == (5, 1, 2, 1, True)
    assert (rows["c"]["first_session_lag"], rows["c"]["spend_events_w1"], rows["c"]["label"]) == (-1, 0, False)
