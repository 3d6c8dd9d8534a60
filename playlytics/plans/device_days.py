"""What each device did on each day, and pictures of devices at past moments.

Nothing here looks ahead: a row about a day follows from that day and earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.functions import parse_mdy_date
from playlytics.plans.prepare import MAX_CHAPTER
from playlytics.plans.reference_sql import date_sql
from playlytics.plans.retention import install_dates
from playlytics.plans.segments import status_from_levels

#: Mondays whose next 14 days the logs cover.
SNAPSHOTS = [dt.date(2016, 3, 7) + dt.timedelta(weeks=k) for k in range(11)]
#: Days after a snapshot in which a purchase counts.
BUYS_WITHIN = 14

COUNTS = ["sessions", "purchases", "revenue", "spend_events", "gems_earned", "gems_spent"]


def device_day_facts(users: DataFrame, sessions: DataFrame, iaps: DataFrame, spendevents: DataFrame) -> DataFrame:
    """One row per device and date with a session, purchase or currency event.

    Each log is reduced to one row per device and date before they meet, so the
    running status sees at most one row per calendar day of a device."""
    amount, none = F.col("amount"), F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    gems = {"gems_earned": F.when(amount < 0, -amount).otherwise(none), "gems_spent": F.when(amount > 0, amount).otherwise(none)}
    chapter = F.when(F.col("chapter") <= MAX_CHAPTER, F.col("chapter"))
    parts = [
        (sessions, {"sessions": one}),
        (iaps, {"purchases": one, "revenue": F.coalesce("rev", none)}),
        (spendevents, {"spend_events": one, "top_chapter": chapter} | gems),
    ]
    events = None
    for log, values in parts:
        columns = [values.get(c, none).alias(c) for c in COUNTS] + [values.get("top_chapter", F.lit(None)).cast("long").alias("top_chapter")]
        rows = log.select("udid", parse_mdy_date("date").alias("date"), *columns)
        events = rows if events is None else events.union(rows)
    days = events.where("udid is not null and date is not null").groupBy("udid", "date").agg(
        *(F.sum(c).alias(c) for c in COUNTS), F.max("top_chapter").alias("top_chapter")
    )
    level = F.when(F.col("purchases") > 0, 2).when(F.col("spend_events") > 0, 1).otherwise(0)
    until = F.max(level).over(Window.partitionBy("udid").orderBy("date"))
    return days.withColumn("status", status_from_levels(until)).join(install_dates(users), "udid", "left").select(
        "udid", "date", F.datediff("date", "install_date").alias("days_since_install"), *COUNTS, "top_chapter", "status"
    )


def nonpayer_snapshots(facts: DataFrame, users: DataFrame, moments: list[dt.date] = SNAPSHOTS) -> DataFrame:
    """Every installed device without a purchase at each of ``moments``: its play
    until then, and whether it buys within two weeks.

    Moments stand among a device's days (``facts`` of :func:`device_day_facts`),
    and windows look back and ahead from them."""
    play = ["sessions", "purchases", "spend_events", "gems_earned", "gems_spent", "top_chapter"]
    at = install_dates(users).withColumn("date", F.explode(F.array(*(F.lit(m) for m in moments)))).where("install_date < date")
    rows = facts.select("udid", "date", *play, F.lit(None).cast("date").alias("install_date")).unionByName(at, allowMissingColumns=True)
    days = Window.partitionBy("udid").orderBy(F.unix_date("date"))
    before = lambda n: days.rangeBetween(-n, -1)
    ever = days.rangeBetween(Window.unboundedPreceding, -1)
    total = lambda c, window: F.coalesce(F.sum(c).over(window), F.lit(0)).cast("long")
    return rows.select(
        F.col("date").alias("snapshot_date"),
        "udid",
        "install_date",
        F.datediff("date", "install_date").alias("days_since_install"),
        total("sessions", before(7)).alias("sessions_7d"),
        total("sessions", before(28)).alias("sessions_28d"),
        F.datediff("date", F.max(F.when(F.col("sessions") > 0, F.col("date"))).over(ever)).alias("days_since_session"),
        total("spend_events", ever).alias("spend_events"),
        (total("gems_spent", ever) - total("gems_earned", ever)).alias("net_amount"),
        F.max("top_chapter").over(ever).alias("top_chapter"),
        (total("purchases", days.rangeBetween(0, BUYS_WITHIN - 1)) > 0).alias("buys_in_14d"),
        total("purchases", ever).alias("_bought"),
    ).where("install_date is not null and _bought = 0").drop("install_date", "_bought")


# DuckDB reference SQL over the raw tables, stating what the jobs return.

_EVENTS = f"""ev AS (
  SELECT udid, {date_sql('date')} AS date, 's' AS log, NULL AS rev, NULL AS amount, NULL AS chapter FROM sessions
  UNION ALL SELECT udid, {date_sql('date')}, 'p', rev, NULL, NULL FROM iaps
  UNION ALL SELECT udid, {date_sql('date')}, 'e', NULL, amount, chapter FROM spendevents),
inst AS (SELECT DISTINCT udid, {date_sql('install_date')} AS install_date FROM users)"""

DEVICE_DAY_FACTS_SQL = f"""WITH {_EVENTS},
d AS (SELECT udid, date, count(*) FILTER (WHERE log = 's') AS sessions, count(*) FILTER (WHERE log = 'p') AS purchases,
             CAST(coalesce(sum(rev), 0) AS BIGINT) AS revenue, count(*) FILTER (WHERE log = 'e') AS spend_events,
             CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS gems_earned,
             CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS BIGINT) AS gems_spent,
             max(chapter) FILTER (WHERE chapter <= 80) AS top_chapter
      FROM ev WHERE udid IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT d.udid, d.date, CAST(d.date - install_date AS INTEGER) AS days_since_install, d.* EXCLUDE (udid, date),
       CASE WHEN sum(purchases) OVER w > 0 THEN 'Converted' WHEN sum(spend_events) OVER w > 0 THEN 'Potential' ELSE 'No Converted' END AS status
FROM d LEFT JOIN inst USING (udid) WINDOW w AS (PARTITION BY d.udid ORDER BY d.date)"""

WEEKLY_NONPAYER_SNAPSHOTS_SQL = f"""WITH {_EVENTS},
snap AS (SELECT CAST(unnest(generate_series(DATE '2016-03-07', DATE '2016-05-16', INTERVAL 7 DAY)) AS DATE) AS snapshot_date),
joined AS (
  SELECT snapshot_date, inst.udid, install_date, ev.*  EXCLUDE (udid)
  FROM snap JOIN inst ON install_date < snapshot_date LEFT JOIN ev ON ev.udid = inst.udid AND ev.date < snapshot_date + 14)
SELECT snapshot_date, udid, CAST(snapshot_date - any_value(install_date) AS INTEGER) AS days_since_install,
       count(*) FILTER (WHERE log = 's' AND date BETWEEN snapshot_date - 7 AND snapshot_date - 1) AS sessions_7d,
       count(*) FILTER (WHERE log = 's' AND date BETWEEN snapshot_date - 28 AND snapshot_date - 1) AS sessions_28d,
       CAST(snapshot_date - max(date) FILTER (WHERE log = 's' AND date < snapshot_date) AS INTEGER) AS days_since_session,
       count(*) FILTER (WHERE log = 'e' AND date < snapshot_date) AS spend_events,
       CAST(coalesce(sum(amount) FILTER (WHERE date < snapshot_date), 0) AS BIGINT) AS net_amount,
       max(chapter) FILTER (WHERE chapter <= 80 AND date < snapshot_date) AS top_chapter,
       count(*) FILTER (WHERE log = 'p' AND date >= snapshot_date) > 0 AS buys_in_14d
FROM joined GROUP BY 1, 2 HAVING count(*) FILTER (WHERE log = 'p' AND date < snapshot_date) = 0"""
