"""Ranges, unusual groups and unusual days against direct computation; groups and spikes are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from fractions import Fraction
from math import comb
from statistics import median

import numpy as np
import pytest

from playlytics import jobs
from playlytics.plans import anomalies, chance
from tests.conftest import data_root, duck


def test_ranges_are_those_of_drawing_devices_anew(spark):
    root = os.path.join(data_root(), "sf0.1")
    found = {r["metric"]: r for r in jobs.kpi_ranges(spark, root).collect()}
    (users, converted), = duck(root, "SELECT count(DISTINCT udid), count(DISTINCT udid) FILTER (WHERE udid IN (SELECT udid FROM iaps)) FROM users")[1]
    revenue = np.array([r for (r,) in duck(root, "SELECT sum(rev) FROM iaps GROUP BY udid")[1]], float)
    both = np.array(duck(root, """SELECT coalesce(p.rev, 0), s.udid IS NOT NULL FROM (SELECT DISTINCT udid FROM sessions WHERE udid IS NOT NULL) s
                                  FULL JOIN (SELECT udid, sum(rev) AS rev FROM iaps GROUP BY udid) p USING (udid)""")[1], float)
    rng, n = np.random.default_rng(5), len(revenue)
    drawn = {
        "conversion_rate": rng.binomial(users, converted / users, 20_000) / users,
        "arppu": np.array([revenue[rng.integers(0, n, n)].mean() for _ in range(8000)]),
        "arpu": np.array([(d := both[rng.integers(0, len(both), len(both))])[:, 0].sum() / d[:, 1].sum() for _ in range(4000)]),
    }
    for metric, values in drawn.items():
        low, high = np.quantile(values, [0.025, 0.975])
        assert found[metric]["low"] == pytest.approx(low, abs=0.1 * (high - low))
        assert found[metric]["high"] == pytest.approx(high, abs=0.1 * (high - low))
        assert found[metric]["low"] < found[metric]["value"] < found[metric]["high"]
    assert found["arppu"]["value"] == jobs.arppu(spark, root).first()["arppu"]


def test_ranges_without_data(spark):
    none = spark.createDataFrame([], "udid string, rev long")
    found = {r["metric"]: tuple(r)[1:] for r in chance.kpi_ranges(none, none, none).collect()}
    assert found["arppu"] == found["arpu"] == (None, None, None)
    assert found["conversion_rate"][0] == 0


def test_p_values_are_exact():
    rng = np.random.default_rng(6)
    for everyone, converted in ((40, 7), (300, 290), (1000, 3), (25, 0)):
        users = rng.integers(1, everyone + 1, 60)
        low = np.maximum(0, users - (everyone - converted))
        k = rng.integers(low, np.minimum(users, converted) + 1)
        found = chance.two_sided(users, k, everyone, converted)
        for n, x, p in zip(users.tolist(), k.tolist(), found):
            each = [Fraction(comb(converted, i) * comb(everyone - converted, n - i), comb(everyone, n)) for i in range(min(n, converted) + 1)]
            assert p == pytest.approx(float(min(1, 2 * min(sum(each[: x + 1]), sum(each[x:])))), rel=1e-9)


def test_a_planted_group_is_found_and_chance_makes_none(spark):
    rng = np.random.default_rng(7)
    kinds = [rng.choice(names, 6000) for names in (["US", "DE", "FR"], ["en", "de"], ["iPhone7", "iPad4", "x86"], ["9.2", "9.3"])]
    planted = (kinds[0] == "DE") & (kinds[2] == "iPad4")
    kind = "country string, lang string, hw_ever_type string, os_ver string, status string"
    for chances in (np.where(planted, 0.25, 0.05), np.full(6000, 0.07)):
        status = np.where(rng.random(6000) < chances, "Converted", "Potential")
        rows = spark.createDataFrame([tuple(map(str, r)) for r in zip(*kinds, status)], kind)
        found = chance.unusual_conversion_groups(rows).collect()
        assert len(found) == 4 * 3 * 4 * 3 - 1
        marked = {(r["country"], r["lang"], r["hw_ever_type"], r["os_ver"]) for r in found if r["unusual"]}
        assert ("DE", None, "iPad4", None) in marked if chances[planted][0] == 0.25 else not marked


def test_groups_match_reference_sql(spark, odd_dir):
    names, expected = duck(odd_dir, chance.CONVERSION_GROUPS_SQL)
    found = jobs.unusual_conversion_groups(spark, odd_dir).select(*names).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_planted_spikes_are_found_and_weekends_are_not(spark):
    start, rng = dt.date(2016, 3, 7), np.random.default_rng(8)
    devices = [int((900 if (start + dt.timedelta(d)).weekday() >= 5 else 400) + rng.integers(-15, 16)) for d in range(60)]
    devices[33] *= 3
    sessions = spark.createDataFrame([(start + dt.timedelta(d), n) for d, n in enumerate(devices)], "date date, n int")
    sessions = sessions.selectExpr("date", "explode(sequence(1, n)) AS udid")
    iaps = sessions.where("udid <= 30 and date <> DATE '2016-03-20'").selectExpr("udid", "date", "CAST(100 AS LONG) AS rev")
    found = anomalies.unusual_days(sessions, iaps).collect()
    assert len(found) == 120
    assert {r["date"] for r in found if r["metric"] == "dau" and r["unusual"]} == {start + dt.timedelta(33)}
    assert {r["date"] for r in found if r["metric"] == "revenue" and r["unusual"]} == {dt.date(2016, 3, 20)}


def test_unusual_days_by_hand(spark, odd_dir):
    dau = {r["date"]: r["dau"] for r in jobs.daily_active_users(spark, odd_dir).collect()}
    revenue = {r["date"]: r["revenue"] for r in jobs.daily_revenue(spark, odd_dir).collect()}
    dates = [min(dau) + dt.timedelta(d) for d in range((max(dau) - min(dau)).days + 1)]
    found = {(r["metric"], r["date"]): r for r in jobs.unusual_days(spark, odd_dir).collect()}
    assert len(found) == 2 * len(dates)
    for metric, known in (("dau", dau), ("revenue", revenue)):
        value = {d: known.get(d, 0) for d in dates}
        level = {d: median([value[x] for x in dates if 0 < abs((x - d).days) <= 7]) for d in dates}
        factor = {w: median([value[d] / level[d] for d in dates if d.weekday() == w and level[d] > 0] or [0]) for w in range(7)}
        for d in dates:
            expected = level[d] * factor[d.weekday()]
            assert found[metric, d]["value"] == value[d]
            assert found[metric, d]["expected"] == pytest.approx(expected)
            deviation = found[metric, d]["deviation"]
            assert deviation == (pytest.approx((value[d] - expected) / expected**0.5, abs=2e-6) if expected > 0 else None)
