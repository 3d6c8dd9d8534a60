"""Devices that play in lockstep, such as emulator farms.

Two devices are alike when they share most of their active hours, where hours
in which many devices play count little.  Comparing all pairs is out of the
question, so devices first meet by a signature: for each of many random orders
of the hours, the first hour in which a device played.  Hours come early in an
order the more often, the more they count, so two devices agree on an order with
a chance equal to their likeness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.operators import attach_scalars

#: Active hours that a device needs to be judged.
LEAST_HOURS = 10
#: Share of the hours, by weight, that links two devices.
LIKENESS = 0.8
#: Devices meet if they agree on all orders of one of so many groups.  At a likeness of 0.8 they do in 997 of 1000 cases.
GROUPS, ORDERS = 32, 8
#: Devices under a key with which each other one there is compared.
COMPARED = 50


def active_hours(typed_sessions: DataFrame) -> DataFrame:
    """udid and hour (hours since 1970) of devices with enough active hours."""
    hour = (F.unix_date(F.col("ts").cast("date")) * 24 + F.hour("ts")).alias("hour")
    # A set per device, so that its name is shuffled with many hours at a time.
    sets = typed_sessions.where("udid is not null and ts is not null").select("udid", hour).groupBy("udid").agg(F.collect_set("hour").alias("hours"))
    return sets.where(F.size("hours") >= LEAST_HOURS).select("udid", F.explode("hours").alias("hour"))


def weighted_hours(hours: DataFrame) -> DataFrame:
    """hour and weight: the logarithm of all devices over those active in it."""
    devices = hours.agg(F.count_distinct("udid").alias("_all"))
    counts = attach_scalars(hours.groupBy("hour").agg(F.count(F.lit(1)).alias("_n")), devices)
    return counts.select("hour", F.log(F.col("_all") / F.col("_n")).alias("weight"))


def hour_sets(hours: DataFrame) -> DataFrame:
    """udid and its hours, in order."""
    return hours.groupBy("udid").agg(F.sort_array(F.collect_set("hour")).alias("hours"))


def profiles(hours: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per distinct set of hours: profile (its devices' least udid), devices, hours, weight, the keys under which it meets others, and a number.

    The number is short to shuffle, but another one each time the rows are computed, so write the table before use.

    A log has few hours, so the hours of a device and their weights are small.
    Devices with the same hours, as in most farms, are compared as one."""
    number = lambda k: F.col("group") * ORDERS + k
    uniform = lambda k: F.xxhash64("hour", number(k)) / F.lit(2.0**64) + 0.5
    places = [(-F.log(F.greatest(uniform(k), F.lit(1e-18))) / F.col("weight")).alias(f"p{k}") for k in range(ORDERS)]
    groups = weights.where("weight > 0").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))))
    orders = groups.select("hour", "group", "weight", *places)
    same = hour_sets(hours).groupBy("hours").agg(F.min("udid").alias("profile"), F.count(F.lit(1)).alias("devices"))
    # Each profile's places are found and joined where its row is, so only that one row is shuffled.
    same = same.repartition("profile")
    first = same.select("profile", F.explode("hours").alias("hour")).join(F.broadcast(orders), "hour")
    # No two hours have the same place in an order, so the least place tells the hour.
    least = first.groupBy("profile", "group").agg(F.sum("weight").alias("weight"), *(F.min(f"p{k}").alias(f"p{k}") for k in range(ORDERS)))
    key = F.xxhash64("group", *(f"p{k}" for k in range(ORDERS)))
    keys = least.groupBy("profile").agg(F.first("weight").alias("weight"), F.collect_list(key).alias("keys"))
    return same.join(keys, "profile").withColumn("number", F.monotonically_increasing_id())


def linked_profiles(found: DataFrame, weights: DataFrame, written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Pairs of profiles (a, b: their numbers) that are alike, from a written table of :func:`profiles`.

    Profiles that share a key are compared on all their hours: each with a bounded
    number of them, other ones under every key, so a large farm doesn't make all its pairs.
    ``written`` writes a table and reads it back, so that few pairs are sent to the profiles and not the profiles to them."""
    pairs = written(_meetings(found))
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("number"))
    sides = found.select("number", "hours", "weight").join(ends, "number")
    both = sides.groupBy("a", "b").agg(F.collect_list("hours").alias("_sets"), F.sum("weight").alias("_sum"))
    common = both.select("a", "b", "_sum", F.explode(F.array_intersect(F.col("_sets")[0], F.col("_sets")[1])).alias("hour"))
    shared = common.join(F.broadcast(weights), "hour").groupBy("a", "b", "_sum").agg(F.sum("weight").alias("_common"))
    return shared.where(F.col("_common") >= LIKENESS * (F.col("_sum") - F.col("_common"))).select("a", "b")


def _meetings(found: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of profiles to compare."""
    # The lot, unlike the number, is the same in every run, and so are the profiles chosen by it.
    keyed = found.select("number", F.hash("profile").alias("lot"), F.explode("keys").alias("key"))
    under = Window.partitionBy("key")
    drawn = keyed.withColumn("_k", F.row_number().over(under.orderBy(F.xxhash64("key", "lot"), "lot")))
    chosen = F.collect_list(F.when(F.col("_k") <= COMPARED, F.col("number"))).over(under)
    met = drawn.withColumn("_met", chosen).where(F.size("_met") > 1).select("number", F.explode("_met").alias("_b"))
    return met.where("number <> _b").select(F.least("number", "_b").alias("a"), F.greatest("number", "_b").alias("b")).distinct()


def farms(found: DataFrame, links: DataFrame, hours: DataFrame, written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """udid, farm_id and farm_size of all devices that are connected with another.

    Each linked profile takes over the least name among its neighbours until nothing
    changes; names also jump to the name of their name, so chains shorten by half each time.
    ``written`` writes a table and reads it back, which every round needs."""
    both = written(links.union(links.select("b", "a")))
    names = written(both.select(F.col("a").alias("number"), F.col("a").alias("name")).distinct())
    while True:
        near = both.join(names, both["b"] == names["number"]).groupBy("a").agg(F.min("name").alias("_near"))
        nearer = names.join(near, names["number"] == near["a"]).select("number", F.col("name").alias("_old"), F.least("name", "_near").alias("name"))
        jumped = nearer.join(names.select(F.col("number").alias("name"), F.col("name").alias("_next")), "name")
        new = written(jumped.select("number", "_old", F.least("name", "_next").alias("name")))
        if new.where("name <> _old").isEmpty():
            break
        names = new.drop("_old")
    # A profile without links is a farm if several devices have it.
    named = found.join(names, "number", "left").where("name is not null or devices > 1").withColumn("name", F.coalesce("name", "number"))
    sizes = named.groupBy("name").agg(F.min("profile").alias("farm_id"), F.sum("devices").alias("farm_size"))
    farmed = written(named.select("name", "hours").join(sizes, "name").drop("name"))
    return hour_sets(hours).join(farmed, "hours").select("udid", "farm_id", "farm_size")
