"""What devices will buy: revenue to expect from payers, and first purchases to
expect from new devices.

Both models are fitted by maximum likelihood.  The one for payers looks at days:
each day a device buys with a chance of its own, until it drops out for good.
Its likelihood depends on three counts per device, so it is fitted on the number
of devices for each combination of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions import parse_mdy_date
from playlytics.operators import attach_scalars
from playlytics.plans.prepare import distinct_users

#: The last day of the period that the logs cover.
LAST_DAY = dt.date(2016, 5, 31)
#: Days that a revenue forecast looks ahead.
FORECAST_DAYS = 21
#: Days after install, the install day included, in which a new device is watched.
EARLY_DAYS = 3
#: Days within which a new device's first purchase is expected.
OUTLOOK_DAYS = 30
#: With fewer buyers than this, the chance of a first purchase isn't estimated.
LEAST_BUYERS = 30


# Payers -------------------------------------------------------------------------


def maximized(value: Callable[[np.ndarray], float], start: np.ndarray, least_step: float = 1e-4) -> np.ndarray:
    """Where ``value`` is largest, by a pattern search: one coordinate after the
    other goes up or down by a step, a whole round that helped is tried again, and the
    step is halved when nothing helps."""
    best, at, step = value(start), start, 1.0
    while step > least_step:
        before = at
        for i in range(len(at)):
            for sign in (step, -step):
                new = at.copy()
                new[i] += sign
                if (found := value(new)) > best:
                    best, at = found, new
                    break
        if at is before:
            step /= 2
        elif (found := value(2 * at - before)) > best:
            best, at = found, 2 * at - before
    return at


def _rising(start: float, count: int) -> np.ndarray:
    """Logarithms of the products of the first 0, 1, ... ``count`` of start, start + 1, ..."""
    return np.concatenate([[0.0], np.cumsum(np.log(start + np.arange(count)))])


@dataclass
class PurchaseDays:
    """A device buys on a day with chance p while it is active, and each day it
    drops out with chance q.  Over all devices p has a beta distribution with
    parameters ``a`` and ``b``, and q one with ``c`` and ``d``."""

    a: float
    b: float
    c: float
    d: float

    def _bought(self, times: np.ndarray, days: np.ndarray) -> np.ndarray:
        """Logarithm of the chance of buying on ``times`` given ones of so many days."""
        size = int(days.max(initial=0)) + 2
        return _rising(self.a, size)[times] + _rising(self.b, size)[days - times] - _rising(self.a + self.b, size)[days]

    def _active(self, days: np.ndarray) -> np.ndarray:
        """The chance of being active for so many days at least."""
        size = int(days.max(initial=0)) + 1
        return np.exp(_rising(self.d, size) - _rising(self.c + self.d, size))[days]

    def likelihood(self, times: np.ndarray, last: np.ndarray, days: np.ndarray) -> np.ndarray:
        """Of ``times`` purchase days in ``days``, the latest of which is day ``last``:
        the device is still active, or it dropped out on one of the days since."""
        size = int(days.max(initial=0)) + 1
        x, day = np.indices((int(times.max(initial=0)) + 1, size))
        dropped = self._active(day) - self._active(day + 1)
        ended = np.where(day >= x, np.exp(self._bought(np.minimum(x, day), day)) * dropped, 0)
        until = np.concatenate([np.zeros((len(ended), 1)), np.cumsum(ended, axis=1)], axis=1)
        return np.exp(self._bought(times, days)) * self._active(days) + until[times, days] - until[times, last]

    def expected(self, times: np.ndarray, last: np.ndarray, days: np.ndarray, ahead: int) -> np.ndarray:
        """Purchase days to expect in the next ``ahead`` days."""
        active = self._active(days[:, None] + np.arange(1, ahead + 1)).sum(axis=1)
        return np.exp(self._bought(times + 1, days + 1)) * active / self.likelihood(times, last, days)

    @classmethod
    def fitted(cls, times: np.ndarray, last: np.ndarray, days: np.ndarray, devices: np.ndarray) -> PurchaseDays:
        """The most likely parameters, given the number of devices for each combination."""

        # Steps along sums and differences of the logarithms change how much devices differ or
        # what the typical one does, but not both; these depend on each other least.
        turned = np.array([[1, 1, 0, 0], [1, -1, 0, 0], [0, 0, 1, 1], [0, 0, 1, -1]], float)

        def value(at: np.ndarray) -> float:
            if np.abs(at).max() > 8:
                return -np.inf
            return float(devices @ np.log(np.maximum(cls(*np.exp(turned @ at)).likelihood(times, last, days), 1e-300)))

        return cls(*np.exp(turned @ maximized(value, np.zeros(4))))


def payer_history(typed_iaps: DataFrame, until: dt.date) -> DataFrame:
    """Per device with a purchase up to ``until``: purchase days after the first
    one (``times``), the number of the latest of them and of all days since the
    first purchase (``last``, ``days``), and count, sum and squares of the revenue per purchase day."""
    bought = typed_iaps.where(F.col("udid").isNotNull() & (F.col("date") <= F.lit(until)))
    each = bought.groupBy("udid", "date").agg(F.sum("rev").cast("double").alias("_rev"))
    return each.groupBy("udid").agg(
        (F.count(F.lit(1)) - 1).alias("times"),
        F.datediff(F.max("date"), F.min("date")).alias("last"),
        F.datediff(F.lit(until), F.min("date")).alias("days"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("_rev").alias("_sum"),
        F.sum(F.col("_rev") * F.col("_rev")).alias("_squares"),
    )


def revenue_per_purchase_day(history: DataFrame) -> DataFrame:
    """``history`` with ``per_day``: the device's own mean revenue, drawn towards
    that of all devices the more, the fewer days it has and the less devices differ."""
    n, own = F.col("_n"), F.col("_sum")
    totals = history.agg(
        F.count(F.lit(1)).alias("_devices"),
        F.sum(n).alias("_days"),
        F.sum(n * n).alias("_days2"),
        F.sum(own).alias("_all"),
        F.sum(F.col("_squares") - own * own / n).alias("_within"),
        F.sum(own * own / n).alias("_between"),
    )
    mean = F.col("_all") / F.col("_days")
    within = F.coalesce(F.try_divide(F.col("_within"), F.col("_days") - F.col("_devices")), F.lit(0.0))
    among = F.try_divide(F.col("_between") - F.col("_all") * mean, F.col("_devices") - 1)
    typical = F.try_divide(F.col("_days") - F.col("_days2") / F.col("_days"), F.col("_devices") - 1)
    differ = F.greatest(F.coalesce(F.try_divide(among - within, typical), F.lit(0.0)), F.lit(0.0))
    scale = totals.select(mean.alias("_mean"), within.alias("_noise"), differ.alias("_differ"))
    drawn = F.try_divide(own * F.col("_differ") + F.col("_mean") * F.col("_noise"), n * F.col("_differ") + F.col("_noise"))
    return attach_scalars(history, scale).withColumn("per_day", F.coalesce(drawn, own / n)).drop("_mean", "_noise", "_differ")


def forecast_revenue(history: DataFrame, ahead: int = FORECAST_DAYS) -> DataFrame:
    """udid and ``forecast``, the revenue to expect in the ``ahead`` days after a
    :func:`payer_history` (a written table, as it is read several times).

    The driver receives one row per combination of three day counts, which the length of
    the log bounds, and sends back the purchase days to expect for each."""
    cells = history.groupBy("times", "last", "days").agg(F.count(F.lit(1)).alias("devices")).toPandas()
    if cells.empty:
        return history.select("udid", F.lit(0.0).alias("forecast"))
    counts = [cells[c].to_numpy(np.int64) for c in ("times", "last", "days")]
    cells["expected"] = PurchaseDays.fitted(*counts, cells["devices"].to_numpy(float)).expected(*counts, ahead)
    expected = history.sparkSession.createDataFrame(
        cells[["times", "last", "days", "expected"]].astype({"times": "int64", "last": "int32", "days": "int32"}),
        "times long, last int, days int, expected double",
    )
    rows = revenue_per_purchase_day(history).join(F.broadcast(expected), ["times", "last", "days"])
    return rows.select("udid", F.greatest(F.col("expected") * F.col("per_day"), F.lit(0.0)).alias("forecast"))


def compared_with_revenue(forecast: DataFrame, typed_iaps: DataFrame, until: dt.date, ahead: int = FORECAST_DAYS) -> DataFrame:
    """``forecast`` with each device's revenue in the ``ahead`` days up to ``until`` and in those after it."""
    age = F.datediff("date", F.lit(until))
    revenue = lambda low, high: F.coalesce(F.sum(F.when(age.between(low, high), F.col("rev"))), F.lit(0)).cast("long")
    actual = typed_iaps.where("udid is not null").groupBy("udid").agg(
        revenue(1 - ahead, 0).alias("previous_revenue"), revenue(1, ahead).alias("actual_revenue")
    )
    return forecast.join(actual, "udid").select("udid", "forecast", "previous_revenue", "actual_revenue")


# New devices --------------------------------------------------------------------


def early_play(users: DataFrame, sessions: DataFrame, iaps: DataFrame, spendevents: DataFrame, until: dt.date = LAST_DAY) -> DataFrame:
    """Devices observed for a day at least after their first days, in which they
    didn't buy: active_days and spent_gems (1 or 0) in these days, the days from
    then to the first purchase or to ``until``, and whether the device bought."""
    dated = lambda table, *more: table.where("udid is not null").select("udid", parse_mdy_date("date").alias("date"), *more).where("date is not null")
    devices = distinct_users(users.where("udid is not null").select("udid", parse_mdy_date("install_date").alias("install_date")))
    devices = devices.where(F.col("install_date") < F.lit(until - dt.timedelta(days=EARLY_DAYS - 1)))
    premium = (F.col("spendtype") == "premiumChoice").cast("int").alias("_spent")
    events = dated(sessions).select("udid", "date", F.lit(1).alias("_active"), F.lit(0).alias("_spent")).union(
        dated(spendevents, premium).where("_spent = 1").select("udid", "date", F.lit(0), "_spent")
    )
    # One row per device and day at most meets the devices, however much one of them plays.
    days = events.groupBy("udid", "date").agg(F.max("_active").alias("_active"), F.max("_spent").alias("_spent"))
    first = dated(iaps).groupBy("udid").agg(F.min("date").alias("_bought"))
    early_end = F.date_add("install_date", EARLY_DAYS - 1)
    early = F.col("date").between(F.col("install_date"), early_end)
    total = lambda how, c: F.coalesce(how(F.when(early, F.col(c))), F.lit(0)).cast("int")
    play = devices.join(days, "udid", "left").groupBy("udid", "install_date").agg(
        total(F.sum, "_active").alias("active_days"), total(F.max, "_spent").alias("spent_gems")
    )
    bought = F.coalesce(F.col("_bought") <= F.lit(until), F.lit(False))
    end = F.when(bought, F.col("_bought")).otherwise(F.lit(until))
    return play.join(first, "udid", "left").where(F.col("_bought").isNull() | (F.col("_bought") > early_end)).select(
        "udid", "active_days", "spent_gems", F.datediff(end, early_end).cast("double").alias("days"), bought.cast("double").alias("bought")
    )


def first_purchase_outlook(devices: DataFrame, within: int = OUTLOOK_DAYS) -> DataFrame:
    """Devices, buyers and the chance of a first purchase ``within`` so many days,
    for each kind of early play in ``devices`` (a written :func:`early_play`).

    The days to the first purchase follow a Weibull distribution whose scale
    depends on active_days and spent_gems.  Devices that haven't bought yet count
    for the days on which they were observed.  The chance is null with too few buyers for an estimate."""
    kinds = devices.groupBy("active_days", "spent_gems").agg(
        F.count(F.lit(1)).alias("users"), F.sum("bought").cast("long").alias("buyers")
    )
    chance = F.lit(None).cast("double")
    if devices.where("bought = 1").count() >= LEAST_BUYERS:
        table = VectorAssembler(inputCols=["active_days", "spent_gems"], outputCol="features").transform(devices)
        estimator = AFTSurvivalRegression(labelCol="days", censorCol="bought", maxIter=1000, tol=1e-10)
        model = estimator.fit(table)
        by_days, by_gems = (float(x) for x in model.coefficients)
        scale = F.exp(F.lit(float(model.intercept)) + by_days * F.col("active_days") + by_gems * F.col("spent_gems"))
        chance = 1 - F.exp(-F.pow(F.lit(float(within)) / scale, F.lit(1 / float(model.scale))))
    return kinds.withColumn(f"chance_{within}_days", chance)
