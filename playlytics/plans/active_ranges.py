"""Active devices for any range of dates, from one small summary per date and country.

A summary is a distinct-count sketch of fixed size.  Sketches of several dates
merge into that of the whole range, so a question about a range never goes back
to the session log, however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.plans.engagement import active_sessions
from playlytics.plans.prepare import distinct_users, prepare_users
from playlytics.plans.reference_sql import ACTIVE_SESSIONS, PREPARED_USERS

#: log2 of a sketch's cells.  Its error is about 0.8%, so 5% is six times that.
SKETCH_SIZE = 14


def daily_summaries(typed_sessions: DataFrame, users: DataFrame) -> DataFrame:
    """date, country (null for devices absent from ``users``) and ``devices``, a sketch of those active."""
    countries = distinct_users(prepare_users(users)).select("udid", "country")
    pairs = active_sessions(typed_sessions).distinct()
    return pairs.join(countries, "udid", "left").groupBy("date", "country").agg(F.hll_sketch_agg("udid", F.lit(SKETCH_SIZE)).alias("devices"))


def active_between(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """country and active_estimate for the dates from ``start`` to ``end``, both included."""
    rows = summaries.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return rows.groupBy("country").agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).cast("double").alias("active_estimate"))


def active_in_every_range(summaries: DataFrame) -> DataFrame:
    """country, start_date, end_date and active_estimate for every pair of dates
    in ``summaries`` (a written table), where the country has an active device.

    For each first date, the sketches up to each last date are merged one after
    the other.  Only ranges between two active dates of a country are
    counted; a range that ends between them has the count of the one before."""
    dates = summaries.groupBy().agg(F.sort_array(F.collect_set("date")).alias("_dates"))
    starts = summaries.withColumnRenamed("date", "_end").crossJoin(F.broadcast(dates)).select(
        "country", "_end", "devices", "_dates", F.explode(F.filter("_dates", lambda d: d <= F.col("_end"))).alias("start_date")
    )
    ranges = Window.partitionBy("country", "start_date").orderBy("_end")
    merged = starts.select(
        "country", "start_date", "_end", "_dates",
        F.hll_sketch_estimate(F.hll_union_agg("devices").over(ranges.rowsBetween(Window.unboundedPreceding, 0))).cast("double").alias("active_estimate"),
        F.lead("_end").over(ranges).alias("_next"),
    )
    ends = F.filter("_dates", lambda d: (d >= F.col("_end")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return merged.select("country", "start_date", F.explode(ends).alias("end_date"), "active_estimate")


# DuckDB reference SQL over the raw tables: the exact numbers.
ACTIVE_IN_EVERY_RANGE_SQL = f"""WITH {ACTIVE_SESSIONS}, {PREPARED_USERS},
c AS (SELECT DISTINCT udid, country FROM pu),
day AS (SELECT DISTINCT act.udid, act.date, c.country FROM act LEFT JOIN c USING (udid)),
d AS (SELECT DISTINCT date FROM day)
SELECT country, a.date AS start_date, b.date AS end_date, count(DISTINCT udid) AS active
FROM d a JOIN d b ON a.date <= b.date JOIN day ON day.date BETWEEN a.date AND b.date GROUP BY 1, 2, 3"""
