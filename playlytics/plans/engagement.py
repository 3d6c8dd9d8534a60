"""Engagement: daily, weekly and monthly active devices and stickiness.

Active-device counts are exact distinct counts.  Spark plans a distinct
aggregate as a partial aggregate on (period, device) before the first
shuffle, so a hot device or a hot day is reduced map-side; the second stage
counts one row per (period, device).  Monthly counts come from their own
distinct pairs: MAU is not a sum of DAU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.functions import week_start, year_month
from playlytics.plans.prepare import distinct_users, prepare_users
from playlytics.plans.reference_sql import ACTIVE_SESSIONS, PREPARED_USERS, ts_sql

# Relative standard deviation asked of the HyperLogLog++ sketches.
APPROX_RSD = 0.01

# Lengths in days of the trailing activity windows.
TRAILING_WINDOWS = (7, 28)


def active_sessions(typed_sessions: DataFrame) -> DataFrame:
    """Session rows that count for activity: a device id and a parsed date."""
    return typed_sessions.filter(F.col("udid").isNotNull() & F.col("date").isNotNull()).select("udid", "date")


def daily_active_users(typed_sessions: DataFrame) -> DataFrame:
    """DAU: distinct devices with a session on each date."""
    return active_sessions(typed_sessions).groupBy("date").agg(F.count_distinct("udid").alias("dau"))


def monthly_active_users(typed_sessions: DataFrame) -> DataFrame:
    """MAU: distinct devices with a session in each ``yyyy-MM`` month."""
    s = active_sessions(typed_sessions).groupBy(F.trunc("date", "MM").alias("month")).agg(F.count_distinct("udid").alias("mau"))
    return s.withColumn("month", year_month("month"))


def weekly_active_users(typed_sessions: DataFrame) -> DataFrame:
    """WAU: distinct devices per Monday-to-Sunday week, named by its Monday."""
    s = active_sessions(typed_sessions).select("udid", week_start("date").alias("week_start"))
    return s.groupBy("week_start").agg(F.count_distinct("udid").alias("wau"))


def stickiness(typed_sessions: DataFrame) -> DataFrame:
    """Each day's DAU over the MAU of its own calendar month.  Both come from
    the distinct (device, date) pairs, so the log is read once."""
    pairs = active_sessions(typed_sessions).distinct()
    dau = daily_active_users(pairs).withColumn("month", year_month("date"))
    return dau.join(monthly_active_users(pairs), "month", "left").select(
        "date", "month", "dau", "mau", (F.col("dau") / F.col("mau")).alias("stickiness")
    )


def trailing_active_users(typed_sessions: DataFrame, windows=TRAILING_WINDOWS) -> DataFrame:
    """Per date with sessions: DAU and, for each ``n`` in ``windows``, the
    distinct devices with a session in the ``n`` days ending that date
    (``active_{n}d``), a rolling alternative to calendar-month MAU.

    Exact, and without copying each device-day ``n`` times.  A device active
    on date ``d`` counts for the dates ``d`` to ``d + n - 1``; its active
    days (distinct, so at most one row per calendar day) are merged into runs
    whose cover intervals touch, each run adds +1 on its first covered date
    and -1 the day after its last, and a running sum over the per-date
    totals gives the count.  The per-device windows share one partitioning by
    device; the delta table holds at most one row per date and window.
    """
    pairs = active_sessions(typed_sessions).distinct()
    sizes = sorted({int(w) for w in windows})
    by_device = Window.partitionBy("udid").orderBy("date")
    deltas = None
    for n in sizes:
        new_run = F.coalesce(F.datediff("date", F.lag("date").over(by_device)) > n, F.lit(True))
        runs = (
            pairs.withColumn("_new", new_run.cast("int"))
            .withColumn("_run", F.sum("_new").over(by_device.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("udid", "_run")
            .agg(F.min("date").alias("_start"), F.max("date").alias("_last"))
        )
        edges = runs.select(
            F.lit(n).alias("_n"),
            F.explode(
                F.array(
                    F.struct(F.col("_start").alias("date"), F.lit(1).alias("delta")),
                    F.struct(F.date_add("_last", n).alias("date"), F.lit(-1).alias("delta")),
                )
            ).alias("_e"),
        ).select("_n", "_e.date", "_e.delta")
        deltas = edges if deltas is None else deltas.unionByName(edges)
    # A zero for every active date and window, so each active date has a
    # row to carry the running total even when no run starts or ends there.
    active_dates = pairs.select("date").distinct()
    zeros = active_dates.select(
        F.explode(F.array(*[F.lit(n) for n in sizes])).alias("_n"), "date", F.lit(0).alias("delta")
    )
    per_date = deltas.unionByName(zeros).groupBy("_n", "date").agg(F.sum("delta").alias("_delta"))
    running = Window.partitionBy("_n").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    covered = per_date.withColumn("_active", F.sum("_delta").over(running))
    wide = covered.groupBy("date").pivot("_n", sizes).agg(F.first("_active"))
    wide = wide.select("date", *[F.col(str(n)).cast("bigint").alias(f"active_{n}d") for n in sizes])
    dau = pairs.groupBy("date").agg(F.count(F.lit(1)).alias("dau"))
    return dau.join(wide, "date", "left").select("date", "dau", *[c for c in wide.columns if c != "date"])


def approx_daily_active_users(typed_sessions: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated DAU from a HyperLogLog++ sketch per date: one shuffle of
    fixed-size sketches instead of distinct pairs."""
    return active_sessions(typed_sessions).groupBy("date").agg(
        F.approx_count_distinct("udid", rsd).cast("double").alias("dau_estimate")
    )


def approx_monthly_active_users(typed_sessions: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated MAU per ``yyyy-MM`` month."""
    s = active_sessions(typed_sessions).select("udid", year_month("date").alias("month"))
    return s.groupBy("month").agg(F.approx_count_distinct("udid", rsd).cast("double").alias("mau_estimate"))


def session_hour_profile(typed_sessions: DataFrame) -> DataFrame:
    """Sessions and distinct devices per wall-clock hour of the session start."""
    s = typed_sessions.filter(F.col("ts").isNotNull())
    return s.groupBy(F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("udid").alias("users")
    )


def dau_by_country(typed_sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Daily active devices per store country (null for unknown devices)."""
    countries = distinct_users(prepare_users(users)).select("udid", "country")
    # Reduce to distinct (date, device) pairs before the join, so a device
    # with a huge session count joins at most once per date.
    pairs = active_sessions(typed_sessions).distinct()
    return pairs.join(countries, "udid", "left").groupBy("date", "country").agg(F.count(F.lit(1)).alias("dau"))


# DuckDB reference SQL over the raw tables, stating what the jobs return.

DAILY_ACTIVE_USERS_SQL = f"""WITH {ACTIVE_SESSIONS}
SELECT date, count(DISTINCT udid) AS dau FROM act GROUP BY date"""

MONTHLY_ACTIVE_USERS_SQL = f"""WITH {ACTIVE_SESSIONS}
SELECT strftime(date, '%Y-%m') AS month, count(DISTINCT udid) AS mau FROM act GROUP BY 1"""

WEEKLY_ACTIVE_USERS_SQL = f"""WITH {ACTIVE_SESSIONS}
SELECT CAST(date - CAST((dayofweek(date) + 6) % 7 AS INTEGER) AS DATE) AS week_start, count(DISTINCT udid) AS wau
FROM act GROUP BY 1"""

STICKINESS_SQL = f"""WITH {ACTIVE_SESSIONS},
d AS (SELECT date, strftime(date, '%Y-%m') AS month, count(DISTINCT udid) AS dau FROM act GROUP BY 1, 2),
m AS (SELECT strftime(date, '%Y-%m') AS month, count(DISTINCT udid) AS mau FROM act GROUP BY 1)
SELECT d.date, d.month, d.dau, m.mau, d.dau / m.mau AS stickiness FROM d JOIN m USING (month)"""

SESSION_HOUR_PROFILE_SQL = f"""WITH t AS (SELECT udid, {ts_sql('ts')} AS ts FROM sessions)
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS sessions, count(DISTINCT udid) AS users
FROM t WHERE ts IS NOT NULL GROUP BY 1"""

DAU_BY_COUNTRY_SQL = f"""WITH {ACTIVE_SESSIONS}, {PREPARED_USERS}
SELECT act.date, c.country, count(DISTINCT act.udid) AS dau
FROM act LEFT JOIN (SELECT DISTINCT udid, country FROM pu) c USING (udid) GROUP BY 1, 2"""

TRAILING_ACTIVE_USERS_SQL = f"""WITH {ACTIVE_SESSIONS},
pairs AS (SELECT DISTINCT udid, date FROM act),
days AS (SELECT date, count(*) AS dau FROM pairs GROUP BY date)
SELECT d.date, d.dau,
       (SELECT count(DISTINCT p.udid) FROM pairs p WHERE p.date BETWEEN d.date - 6 AND d.date) AS active_7d,
       (SELECT count(DISTINCT p.udid) FROM pairs p WHERE p.date BETWEEN d.date - 27 AND d.date) AS active_28d
FROM days d"""
