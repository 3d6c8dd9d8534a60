"""Telling real differences from chance: ranges for the headline figures, and
groups of devices that convert unusually often or seldom."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.operators import attach_scalars
from playlytics.plans.monetization import arppu, arpu
from playlytics.plans.prepare import distinct_users
from playlytics.plans.reference_sql import SEGMENTS
from playlytics.plans.segments import CONVERTED

#: How often the devices are drawn anew.
DRAWS = 4000
#: Bounds of the range of drawn figures.
LOW, HIGH = 0.025, 0.975

ATTRIBUTES = ["country", "lang", "hw_ever_type", "os_ver"]
#: Chance that any group is marked when no group differs.
FALSE_ALARM = 0.05


# Ranges -------------------------------------------------------------------------


def _drawn_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums over one task's rows (metric, above, below, devices) for every draw.

    A device is drawn a Poisson-distributed number of times, so one pass makes all draws,
    and equal devices are drawn together.  Each row has a random stream of its own, so a repeated task gives the same sums."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for row in batch.itertuples():
            times = np.random.Generator(np.random.Philox(key=row.seed & (2**64 - 1))).poisson(row.devices, DRAWS)
            total = sums.setdefault(row.metric, np.zeros((2, DRAWS)))
            total += np.outer([row.above, row.below], times)
    for metric, (above, below) in sums.items():
        yield pd.DataFrame({"metric": metric, "draw": np.arange(DRAWS), "above": above, "below": below})


def kpi_ranges(users: DataFrame, sessions: DataFrame, iaps: DataFrame) -> DataFrame:
    """Conversion rate, ARPPU and ARPU, each with the range in which 95% of its
    values lie when the devices behind it are drawn anew with replacement.

    Only the number of devices for each distinct pair of values goes into the draws."""
    payers = iaps.where("udid is not null").groupBy("udid").agg(F.sum("rev").cast("double").alias("_rev"))
    devices = distinct_users(users.select("udid")).join(payers, "udid", "left").select(F.col("_rev").isNotNull().cast("double").alias("above"), F.lit(1.0).alias("below"))
    active = sessions.where("udid is not null").select("udid").distinct().withColumn("_active", F.lit(1.0))
    everyone = active.join(payers, "udid", "full").select(F.coalesce("_rev", F.lit(0.0)).alias("above"), F.coalesce("_active", F.lit(0.0)).alias("below"))
    metrics = {"conversion_rate": devices, "arppu": payers.select(F.col("_rev").alias("above"), F.lit(1.0).alias("below")), "arpu": everyone}
    kinds = None
    for name, rows in metrics.items():
        counted = rows.groupBy("above", "below").agg(F.count(F.lit(1)).alias("devices")).withColumn("metric", F.lit(name))
        kinds = counted if kinds is None else kinds.union(counted)
    kinds = kinds.withColumn("seed", F.xxhash64("metric", "above", "below"))
    draws = kinds.mapInPandas(_drawn_sums, "metric string, draw int, above double, below double").groupBy("metric", "draw").agg(
        F.try_divide(F.sum("above"), F.sum("below")).alias("_value")
    )
    ranges = draws.groupBy("metric").agg(F.percentile("_value", F.lit(LOW)).alias("low"), F.percentile("_value", F.lit(HIGH)).alias("high"))
    rate = devices.agg(F.coalesce(F.avg("above"), F.lit(0.0)).alias("value"))
    values = rate.select(F.lit("conversion_rate").alias("metric"), "value")
    values = values.union(arppu(iaps).select(F.lit("arppu"), "arppu")).union(arpu(iaps, sessions).select(F.lit("arpu"), "arpu"))
    known = lambda c: F.when(F.col("value").isNotNull(), F.col(c)).alias(c)
    return values.join(F.broadcast(ranges), "metric", "left").select("metric", "value", known("low"), known("high"))


# Groups -------------------------------------------------------------------------


def _log_factorial(n: np.ndarray) -> np.ndarray:
    """Stirling's series, after a few steps up for small numbers."""
    x = np.asarray(n, float) + 1
    steps = np.zeros_like(x)
    for _ in range(10):
        small = x < 10
        steps += np.where(small, np.log(np.where(small, x, 1)), 0)
        x = np.where(small, x + 1, x)
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - steps


def two_sided(users: np.ndarray, converted: np.ndarray, everyone: int, all_converted: int) -> np.ndarray:
    """Twice the chance of at least so extreme a number of converted devices among
    ``users`` drawn without replacement, at most 1 (the exact hypergeometric test)."""
    choose = lambda n, k: _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    n, k, rest = users.astype(float), converted.astype(float), float(everyone - all_converted)
    log_here = choose(np.full_like(n, all_converted), k) + choose(np.full_like(n, rest), n - k) - choose(np.full_like(n, everyone), n)
    # Away from the expected number, each further term is smaller than the one before.
    up = k * everyone >= n * all_converted
    ratio, total, at = np.ones_like(n), np.ones_like(n), k.copy()
    going = np.ones(len(n), bool)
    while going.any():
        more = (all_converted - at) * (n - at) / np.maximum((at + 1) * (rest - n + at + 1), 1)
        less = at * (rest - n + at) / np.maximum((all_converted - at + 1) * (n - at + 1), 1)
        ratio = np.where(going, ratio * np.where(up, more, less), 0)
        total += ratio
        at += np.where(up, 1, -1)
        going = ratio > total * 1e-17
    here = np.exp(log_here)
    return np.minimum(1.0, 2 * np.minimum(here * total, 1 - here * total + here))


def unusual_conversion_groups(segmented: DataFrame) -> DataFrame:
    """Devices and conversion of every group that shares the values of one to four
    attributes, with the chance of so unusual a conversion if the group were drawn at random.

    A group is marked when that chance stays small after allowing for the number of
    groups.  Devices are first counted by all attributes together; groups are made from these counts."""
    cells = segmented.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("status") == CONVERTED).alias("converted"))
    sets = [list(s) for size in range(1, len(ATTRIBUTES) + 1) for s in combinations(ATTRIBUTES, size)]
    groups = cells.groupingSets([[F.col(c) for c in s] for s in sets], *ATTRIBUTES).agg(
        F.sum("users").alias("users"), F.sum("converted").alias("converted")
    )
    totals = cells.agg(F.sum("users").alias("_all"), F.sum("converted").alias("_all_converted"))

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                numbers = (batch["users"].to_numpy(), batch["converted"].to_numpy(), int(batch["_all"].iloc[0]), int(batch["_all_converted"].iloc[0]))
                yield batch[["users", "converted"]].assign(p_value=two_sided(*numbers))

    # Groups with the same numbers share one test.
    pairs = attach_scalars(groups.select("users", "converted").distinct(), totals)
    tested = pairs.mapInPandas(test, "users long, converted long, p_value double")
    rows = attach_scalars(groups.join(tested, ["users", "converted"]), groups.agg(F.count(F.lit(1)).alias("_groups")))
    return rows.select(
        *ATTRIBUTES, "users", "converted", (F.col("converted") / F.col("users")).alias("conversion_rate"), "p_value",
        (F.col("p_value") * F.col("_groups") <= FALSE_ALARM).alias("unusual"),
    )


# DuckDB reference SQL over the raw tables: the counts of every group.
CONVERSION_GROUPS_SQL = f"""WITH {SEGMENTS}
SELECT country, lang, hw_ever_type, os_ver, count(*) AS users, count(*) FILTER (WHERE status = 'Converted') AS converted,
       count(*) FILTER (WHERE status = 'Converted') / count(*) AS conversion_rate
FROM seg GROUP BY CUBE (country, lang, hw_ever_type, os_ver)
HAVING grouping(country, lang, hw_ever_type, os_ver) < 15"""
