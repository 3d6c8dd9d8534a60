"""Farms of devices that play at the same hours, made up for the test, among devices that don't."""

from __future__ import annotations

import datetime as dt
import re
from itertools import combinations
from math import log

import numpy as np

from playlytics import jobs
from playlytics.plans import lockstep

START = dt.datetime(2016, 3, 1)


def farms_by_all_pairs(hours: dict[str, set[int]]) -> dict[str, tuple[str, int]]:
    """farm_id and farm_size of each device in a farm, by comparing every two devices."""
    hours = {d: h for d, h in hours.items() if len(h) >= 10}
    count = {h: sum(h in x for x in hours.values()) for h in set().union(*hours.values())}
    weight = {h: log(len(hours) / n) for h, n in count.items()}
    farm = {d: d for d in hours}
    for a, b in combinations(sorted(hours), 2):
        every = sum(weight[h] for h in hours[a] | hours[b])
        if every and sum(weight[h] for h in hours[a] & hours[b]) / every >= 0.8 and farm[a] != farm[b]:
            old, new = max(farm[a], farm[b]), min(farm[a], farm[b])
            farm = {d: new if f == old else f for d, f in farm.items()}
    sizes = {f: list(farm.values()).count(f) for f in farm.values()}
    return {d: (f, sizes[f]) for d, f in farm.items() if sizes[f] > 1}


def test_planted_farms_are_found(spark, tmp_path):
    rng = np.random.default_rng(4)
    evening = np.array([1 + 8 * (h % 24 in (19, 20, 21)) for h in range(1440)], float)
    play = lambda n: set(rng.choice(1440, n, replace=False, p=evening / evening.sum()).tolist())
    hours = {f"d{i:03}": play(int(rng.integers(3, 90))) for i in range(300)}
    for name, devices, changes in (("x", 60, 3), ("y", 5, 0), ("z", 2, 1)):
        script = play(70)
        for i in range(devices):
            dropped = set(rng.choice(sorted(script), changes, replace=False).tolist())
            hours[f"{name}{i:03}"] = (script - dropped) | play(changes)
    rows = [(d, f"{t.month}/{t.day}/16 {t.hour}:07", f"{t.month}/{t.day}/16", 1, None) for d, hs in hours.items() for t in (START + dt.timedelta(hours=h) for h in hs)]
    kind = "udid string, ts string, date string, session_num long, last_session_termination_type string"
    spark.createDataFrame([*rows, *rows[:50], (None, *rows[0][1:])], kind).write.parquet(f"{tmp_path}/sessions.parquet")
    found = {r["udid"]: (r["farm_id"], r["farm_size"]) for r in jobs.lockstep_devices(spark, str(tmp_path)).collect()}
    expected = farms_by_all_pairs(hours)
    assert {d[0] for d in expected} == {"x", "y", "z"}
    assert found == expected


def test_ordinary_logs_have_no_farms(spark, odd_dir):
    assert jobs.lockstep_devices(spark, odd_dir).count() == 0


def test_profiles_are_shuffled_once_not_per_group_of_orders(spark):
    hours = spark.createDataFrame([(f"d{i}", h) for i in range(3) for h in range(i, i + 12)], "udid string, hour int")
    found = lockstep.profiles(hours, lockstep.weighted_hours(hours))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(profile" in plan
    assert not re.search(r"hashpartitioning\(profile#\d+, group", plan)


def test_hours_and_keys_are_shuffled_once(spark):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    sessions = spark.createDataFrame([(f"d{i}", START + dt.timedelta(hours=h)) for i in range(3) for h in range(i, i + 12)], "udid string, ts timestamp_ntz")
    hours = lockstep.active_hours(sessions)
    assert plan(hours).count("hashpartitioning(") == 1
    weights = lockstep.weighted_hours(hours)
    tables = []
    lockstep.linked_profiles(lockstep.profiles(hours, weights), weights, lambda df: tables.append(df) or df)
    assert len(re.findall(r"hashpartitioning\(key#", plan(tables[0]))) == 1
