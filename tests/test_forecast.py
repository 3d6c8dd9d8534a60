"""Models of future purchases: right likelihoods, recovered effects, and forecasts that hold on weeks they haven't seen."""

from __future__ import annotations

import os
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlytics import jobs
from playlytics.plans import forecast
from playlytics.plans.forecast import PurchaseDays
from tests.conftest import data_root


def histories(days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of purchase days and latest one within ``days``, and how many histories have it."""
    pairs = [(0, 0, 1)] + [(x, last, comb(last - 1, x - 1)) for last in range(1, days + 1) for x in range(1, last + 1)]
    return tuple(np.array(c) for c in zip(*pairs))


def test_all_histories_together_are_certain():
    model, (times, last, ways) = PurchaseDays(0.7, 5.0, 0.4, 3.0), histories(9)
    assert ways @ model.likelihood(times, last, np.full(len(times), 9)) == pytest.approx(1)


def test_expected_days_follow_from_the_likelihood():
    """A purchase on the next day makes a longer history."""
    model, (times, last, _) = PurchaseDays(1.3, 8.0, 0.6, 9.0), histories(7)
    days = np.full(len(times), 7)
    longer = model.likelihood(times + 1, days + 1, days + 1)
    assert model.expected(times, last, days, 1) == pytest.approx(longer / model.likelihood(times, last, days))


def test_fitting_recovers_how_devices_buy():
    """The history of 60,000 made-up devices is drawn from known parameters."""
    rng, n, days = np.random.default_rng(1), 60_000, 60
    p, q = rng.beta(1.0, 6.0, n), rng.beta(1.0, 20.0, n)
    active = rng.geometric(q) - 1
    bought = (rng.random((n, days)) < p[:, None]) & (np.arange(days) < active[:, None])
    times, last = bought.sum(axis=1), np.where(bought.any(axis=1), days - bought[:, ::-1].argmax(axis=1), 0)
    cells, devices = np.unique(np.stack([times, last]), axis=1, return_counts=True)
    model = PurchaseDays.fitted(*cells, np.full(len(devices), days), devices.astype(float))
    assert model.a / (model.a + model.b) == pytest.approx(1 / 7, rel=0.05)
    assert model.c / (model.c + model.d) == pytest.approx(1 / 21, rel=0.1)


def test_forecast_beats_the_same_as_before(spark):
    found = jobs.payer_revenue_forecast(spark, os.path.join(data_root(), "sf0.1")).toPandas()
    assert len(found) >= 500 and found["udid"].is_unique and (found["forecast"] >= 0).all()
    error = lambda c: ((found[c] - found["actual_revenue"]) ** 2).mean()
    assert error("forecast") < 0.5 * error("previous_revenue")
    ranks, buys = found["forecast"].rank(), found["actual_revenue"] > 0
    area = (ranks[buys].sum() - buys.sum() * (buys.sum() + 1) / 2) / (buys.sum() * (~buys).sum())
    assert area >= 0.85


def test_forecast_without_purchases(spark):
    none = spark.createDataFrame([], "udid string, date date, rev long")
    history = forecast.payer_history(none, forecast.LAST_DAY)
    assert forecast.forecast_revenue(history).collect() == []


def test_one_payer_gets_a_forecast(spark):
    one = spark.sql("SELECT 'a' AS udid, DATE '2016-05-01' AS date, 500L AS rev")
    (row,) = forecast.forecast_revenue(forecast.payer_history(one, forecast.LAST_DAY)).collect()
    assert 0 <= row["forecast"] < 500 * forecast.FORECAST_DAYS


def test_outlook_recovers_known_effects(spark):
    """Made-up devices, most of them observed too briefly to see the purchase."""
    rng, n = np.random.default_rng(2), 40_000
    active, spent = rng.integers(0, 4, n), rng.integers(0, 2, n)
    scale = np.exp(7.0 - 0.8 * active - 0.6 * spent)
    days = np.ceil(scale * rng.exponential(size=n) ** 1.4 + 1e-9)
    observed = rng.integers(1, 90, n)
    rows = [(int(a), int(s), float(min(d, o)), float(d <= o)) for a, s, d, o in zip(active, spent, days, observed)]
    devices = spark.createDataFrame(rows, "active_days int, spent_gems int, days double, bought double")
    found = forecast.first_purchase_outlook(devices).collect()
    assert len(found) == 8 and sum(r["users"] for r in found) == n
    for r in found:
        truth = 1 - np.exp(-((30 / np.exp(7.0 - 0.8 * r["active_days"] - 0.6 * r["spent_gems"])) ** (1 / 1.4)))
        assert r["chance_30_days"] == pytest.approx(truth, rel=0.12, abs=0.01)


def test_outlook_parameters_are_the_most_likely(spark):
    """No small step away from the fitted parameters makes the log of early play likelier."""
    t = jobs._tables(spark, os.path.join(data_root(), "sf0.1"))
    early = forecast.early_play(t.users, t.sessions, t.iaps, t.spendevents)
    rows = early.groupBy("active_days", "spent_gems", "days", "bought").agg(F.count("*").alias("n")).toPandas()
    found = forecast.first_purchase_outlook(early).toPandas()
    x, z, days, bought, n = (rows[c].to_numpy(float) for c in rows.columns)

    def value(p: np.ndarray) -> float:
        log_ratio = (np.log(days) - p[0] - p[1] * x - p[2] * z) / np.exp(p[3])
        return float(n @ (bought * (log_ratio - p[3]) - np.exp(log_ratio)))

    best = forecast.maximized(value, np.array([5.0, 0.0, 0.0, 0.0]), 1e-7)
    scale = np.exp(best[0] + best[1] * found["active_days"] + best[2] * found["spent_gems"])
    assert found["chance_30_days"].to_numpy() == pytest.approx((1 - np.exp(-((30 / scale) ** np.exp(-best[3])))).to_numpy(), rel=1e-3)


def test_outlook_stays_open_with_few_buyers(spark):
    devices = spark.createDataFrame([(1, 0, 5.0, 1.0), (2, 1, 9.0, 0.0)], "active_days int, spent_gems int, days double, bought double")
    assert {r["chance_30_days"] for r in forecast.first_purchase_outlook(devices).collect()} == {None}
