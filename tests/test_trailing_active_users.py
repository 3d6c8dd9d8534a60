"""Trailing-window active devices against a brute-force count on a small
hand-made log."""

from __future__ import annotations

import datetime as dt

from playlytics.plans import engagement, prepare

SESSIONS = "udid string, ts string, date string, session_num bigint, last_session_termination_type string"


def _log(spark):
    rows = []
    # A: active every day 3/1 to 3/20 (one long run, no run edge inside it).
    rows += [("A", f"3/{d}/16 10:00", f"3/{d}/16", d, None) for d in range(1, 21)]
    # B: active 3/1, then 7 days later (covers touch), then 9 days after that.
    rows += [("B", "3/1/16 9:00", "3/1/16", 1, None), ("B", "3/8/16 9:00", "3/8/16", 2, None),
             ("B", "3/17/16 9:00", "3/17/16", 3, None), ("B", "3/17/16 9:30", "3/17/16", 4, None)]
    # C: a single day; odd rows that must not count.
    rows += [("C", "3/5/16 9:00", "3/5/16", 1, None), (None, "3/6/16 9:00", "3/6/16", 1, None),
             ("C", "3/9/16 9:00", "NA", 2, None)]
    return spark.createDataFrame(rows, SESSIONS)


def test_trailing_counts_equal_brute_force(spark):
    raw = _log(spark)
    typed = prepare.prepare_sessions(raw)
    got = {r.date: (r.dau, r.active_7d, r.active_28d) for r in engagement.trailing_active_users(typed).collect()}

    active = {}
    for r in typed.filter("udid is not null and date is not null").collect():
        active.setdefault(r.date, set()).add(r.udid)

    def within(day, n):
        return len({u for d, us in active.items() if 0 <= (day - d).days < n for u in us})

    want = {d: (len(us), within(d, 7), within(d, 28)) for d, us in active.items()}
    assert got == want
    assert got[dt.date(2016, 3, 14)] == (1, 2, 3)
    assert got[dt.date(2016, 3, 15)] == (1, 1, 3)
