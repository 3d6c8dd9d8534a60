"""Monetization: paying rate, revenue per user and per payer, revenue
breakdowns and purchase timing.

Whole-period ratios are one-row aggregates; two of them are combined with a
cross join of one row by one row.  Breakdowns aggregate first and join the
device attributes to the small per-device result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.functions import first_parts, week_start, year_month
from playlytics.operators import first_k_positions
from playlytics.operators.scalars import attach_scalars
from playlytics.plans.engagement import APPROX_RSD, active_sessions, monthly_active_users
from playlytics.plans.prepare import distinct_users, prepare_users
from playlytics.plans.reference_sql import ACTIVE_SESSIONS, PREPARED_USERS, date_sql, ts_sql

# Revenue above this is treated as an outlier worth listing.
OUTLIER_REVENUE = 3000

# Days after install covered by the lifetime-value curve (day 0 is install day).
LTV_HORIZON_DAYS = 30


def paying_user_rate(typed_iaps: DataFrame, typed_sessions: DataFrame) -> DataFrame:
    """PUR per month: distinct payers over that month's MAU.  A payer needs
    no session in the month; a month without sessions has a null rate."""
    payers = (
        typed_iaps.filter(F.col("date").isNotNull())
        .groupBy(F.trunc("date", "MM").alias("month"))
        .agg(F.count_distinct("udid").alias("payers"))
        .withColumn("month", year_month("month"))
    )
    return (
        payers.join(monthly_active_users(typed_sessions), "month", "full")
        .select(
            "month",
            F.coalesce("payers", F.lit(0)).alias("payers"),
            "mau",
            F.try_divide(F.coalesce("payers", F.lit(0)), F.col("mau")).cast("double").alias("pur"),
        )
    )


def arppu(iaps: DataFrame) -> DataFrame:
    """Revenue over distinct paying devices, over every purchase row."""
    return iaps.agg(F.sum("rev").alias("revenue"), F.count_distinct("udid").alias("payers")).select(
        "revenue", "payers", F.try_divide(F.col("revenue"), F.col("payers")).cast("double").alias("arppu")
    )


def arpu(iaps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Revenue over distinct devices with a session (registered devices
    without sessions do not count)."""
    revenue = iaps.agg(F.sum("rev").alias("revenue"))
    active = sessions.agg(F.count_distinct("udid").alias("active_users"))
    return attach_scalars(revenue, active).select(
        "revenue", "active_users", F.try_divide(F.col("revenue"), F.col("active_users")).cast("double").alias("arpu")
    )


def daily_revenue(typed_iaps: DataFrame) -> DataFrame:
    """Purchases, distinct payers and revenue per parsed purchase date."""
    return typed_iaps.filter(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("udid").alias("payers"),
        F.sum("rev").alias("revenue"),
    )


def revenue_by_product_family(iaps: DataFrame) -> DataFrame:
    """Purchases, payers and revenue per product family (first three parts
    of the product id)."""
    return iaps.groupBy(first_parts("prod_name", "_", 3).alias("prod_names")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("udid").alias("payers"),
        F.sum("rev").alias("revenue"),
    )


def _purchases_with_country(iaps: DataFrame, users: DataFrame) -> DataFrame:
    # Aggregate purchases per device first, then attach the country: the join
    # sees one row per paying device, however many purchases it made.
    per_device = iaps.filter(F.col("udid").isNotNull()).groupBy("udid").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("rev").alias("revenue")
    )
    countries = distinct_users(prepare_users(users)).select("udid", "country")
    return per_device.join(countries, "udid", "inner")


def revenue_by_country(iaps: DataFrame, users: DataFrame) -> DataFrame:
    """Payers, purchases and revenue per store country of known devices."""
    return _purchases_with_country(iaps, users).groupBy("country").agg(
        F.count(F.lit(1)).alias("payers"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )


def approx_payers_by_country(iaps: DataFrame, users: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated payers (HyperLogLog++) and exact revenue per country, from
    one sketch per country over the purchase rows."""
    countries = distinct_users(prepare_users(users)).select("udid", "country")
    return iaps.select("udid", "rev").join(countries, "udid").groupBy("country").agg(
        F.approx_count_distinct("udid", rsd).cast("double").alias("payers_estimate"),
        F.sum("rev").alias("revenue"),
    )


def first_purchase_product(typed_iaps: DataFrame) -> DataFrame:
    """Devices per product family of their first purchase (least timestamp,
    ties by least product id)."""
    first = (
        typed_iaps.filter(F.col("udid").isNotNull() & F.col("ts").isNotNull())
        .groupBy("udid")
        .agg(F.min(F.struct("ts", "prod_name")).alias("_first"))
    )
    return first.groupBy(first_parts(F.col("_first.prod_name"), "_", 3).alias("prod_names")).agg(
        F.count(F.lit(1)).alias("payers")
    )


def purchases_by_weekday(typed_iaps: DataFrame) -> DataFrame:
    """Purchase rows per weekday of the parsed date, Sunday = 1."""
    return typed_iaps.filter(F.col("date").isNotNull()).groupBy("weekday_num", "weekday").agg(
        F.count(F.lit(1)).alias("purchases")
    )


def purchases_by_hour(typed_iaps: DataFrame) -> DataFrame:
    """Purchase rows per wall-clock hour of the parsed timestamp."""
    return typed_iaps.filter(F.col("ts").isNotNull()).groupBy(F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("purchases")
    )


def top_k_outliers(iaps: DataFrame, above: int = OUTLIER_REVENUE, k: int = 6) -> DataFrame:
    """The ``k`` smallest revenues above ``above``, ascending, numbered."""
    big = iaps.select("rev").filter(F.col("rev") > above)
    return first_k_positions(big, "rev", k).select(F.col("position").cast("int"), "rev")


def install_cohort_ltv(typed_iaps: DataFrame, users: DataFrame, typed_sessions: DataFrame, horizon: int = LTV_HORIZON_DAYS) -> DataFrame:
    """Cumulative revenue per installed device by days since install, per
    Monday-to-Sunday install week, for days 0 to ``horizon``.

    A purchase counts on day ``purchase date - install date``; one dated
    before its install (device clock or late install record) counts on day
    0.  Purchases after ``horizon`` days lie outside the curve.  Every
    install week gets a row for every day, with zero revenue on days without
    purchases.  ``complete`` is true when every device of the week had been
    installed at least ``day`` days before the last session date in the log;
    purchases are too rare to tell where the log ends.

    Purchases are summed per (week, day) before anything else, so the
    running sum is a window over at most ``horizon + 1`` rows per week.
    """
    installs = (
        distinct_users(prepare_users(users))
        .filter(F.col("install_date").isNotNull())
        .select("udid", "install_date")
    )
    bought = typed_iaps.filter(F.col("date").isNotNull()).select("udid", "date", "rev")
    daily = (
        bought.join(installs, "udid", "inner")
        .select(
            week_start("install_date").alias("install_week"),
            F.greatest(F.datediff("date", "install_date"), F.lit(0)).alias("day"),
            "rev",
        )
        .filter(F.col("day") <= horizon)
        .groupBy("install_week", "day")
        .agg(F.sum("rev").alias("revenue"))
    )
    grid = (
        installs.groupBy(week_start("install_date").alias("install_week"))
        .agg(F.count(F.lit(1)).alias("installs"))
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
    )
    last_seen = active_sessions(typed_sessions).agg(F.max("date").alias("_last"))
    running = Window.partitionBy("install_week").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    curve = grid.join(daily, ["install_week", "day"], "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0)).cast("bigint")
    )
    return (
        attach_scalars(curve.withColumn("cumulative_revenue", F.sum("revenue").over(running)), last_seen)
        .select(
            "install_week",
            F.col("day").cast("int").alias("day"),
            "installs",
            "revenue",
            "cumulative_revenue",
            (F.col("cumulative_revenue") / F.col("installs")).alias("ltv"),
            F.coalesce(F.date_add("install_week", F.col("day") + 6) <= F.col("_last"), F.lit(False)).alias("complete"),
        )
    )


def purchase_intervals(typed_iaps: DataFrame) -> DataFrame:
    """Days between a repeat buyer's consecutive purchase days, by the
    product family bought on the later day, to time offers.

    ``purchases`` counts (device, later day, family) combinations that lie
    ``interval_days`` after the device's previous purchase day;
    ``buyers`` the distinct devices among them.  A device's first purchase
    day has no interval.  Rows need a device id and a parsed date.

    Purchases are reduced to distinct (device, day) pairs before the
    ordered window, so a device holds at most one row per calendar day in
    it however many purchases it makes.
    """
    bought = typed_iaps.filter(F.col("udid").isNotNull() & F.col("date").isNotNull())
    days = bought.select("udid", "date").distinct()
    previous = F.lag("date").over(Window.partitionBy("udid").orderBy("date"))
    gaps = days.select("udid", "date", F.datediff("date", previous).alias("interval_days")).filter(
        F.col("interval_days").isNotNull()
    )
    families = bought.select("udid", "date", "prod_names").distinct()
    return (
        gaps.join(families, ["udid", "date"], "inner")
        .groupBy("prod_names", F.col("interval_days").cast("int").alias("interval_days"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("udid").alias("buyers"))
    )


# DuckDB reference SQL over the raw tables, stating what the jobs return.

_PROD_NAMES = "split_part(prod_name, '_', 1) || '_' || split_part(prod_name, '_', 2) || '_' || split_part(prod_name, '_', 3)"

PAYING_USER_RATE_SQL = f"""WITH {ACTIVE_SESSIONS},
m AS (SELECT strftime(date, '%Y-%m') AS month, count(DISTINCT udid) AS mau FROM act GROUP BY 1),
p AS (SELECT strftime({date_sql('date')}, '%Y-%m') AS month, count(DISTINCT udid) AS payers
      FROM iaps WHERE {date_sql('date')} IS NOT NULL GROUP BY 1),
k AS (SELECT month FROM m UNION SELECT month FROM p)
SELECT k.month, coalesce(p.payers, 0) AS payers, m.mau, coalesce(p.payers, 0) / m.mau AS pur
FROM k LEFT JOIN m USING (month) LEFT JOIN p USING (month)"""

ARPPU_SQL = """SELECT CAST(sum(rev) AS BIGINT) AS revenue, count(DISTINCT udid) AS payers,
       CASE WHEN count(DISTINCT udid) > 0 THEN sum(rev) / count(DISTINCT udid) END AS arppu
FROM iaps"""

ARPU_SQL = """WITH r AS (SELECT CAST(sum(rev) AS BIGINT) AS revenue FROM iaps),
a AS (SELECT count(DISTINCT udid) AS active_users FROM sessions)
SELECT revenue, active_users, CASE WHEN active_users > 0 THEN revenue / active_users END AS arpu FROM r, a"""

DAILY_REVENUE_SQL = f"""WITH t AS (SELECT udid, {date_sql('date')} AS date, rev FROM iaps)
SELECT date, count(*) AS purchases, count(DISTINCT udid) AS payers, CAST(sum(rev) AS BIGINT) AS revenue
FROM t WHERE date IS NOT NULL GROUP BY date"""

REVENUE_BY_PRODUCT_FAMILY_SQL = f"""SELECT {_PROD_NAMES} AS prod_names, count(*) AS purchases,
       count(DISTINCT udid) AS payers, CAST(sum(rev) AS BIGINT) AS revenue
FROM iaps GROUP BY 1"""

REVENUE_BY_COUNTRY_SQL = f"""WITH {PREPARED_USERS},
c AS (SELECT DISTINCT udid, country FROM pu)
SELECT c.country, count(DISTINCT i.udid) AS payers, count(*) AS purchases, CAST(sum(i.rev) AS BIGINT) AS revenue
FROM iaps i JOIN c ON i.udid = c.udid GROUP BY 1"""

FIRST_PURCHASE_PRODUCT_SQL = f"""WITH t AS (SELECT udid, {ts_sql('ts')} AS ts, prod_name FROM iaps),
f AS (SELECT udid, prod_name, row_number() OVER (PARTITION BY udid ORDER BY ts, prod_name) AS rn
      FROM t WHERE udid IS NOT NULL AND ts IS NOT NULL)
SELECT {_PROD_NAMES} AS prod_names, count(*) AS payers FROM f WHERE rn = 1 GROUP BY 1"""

PURCHASES_BY_WEEKDAY_SQL = f"""WITH t AS (SELECT {date_sql('date')} AS date FROM iaps)
SELECT CAST(dayofweek(date) + 1 AS INTEGER) AS weekday_num, strftime(date, '%a') AS weekday, count(*) AS purchases
FROM t WHERE date IS NOT NULL GROUP BY 1, 2"""

PURCHASES_BY_HOUR_SQL = f"""WITH t AS (SELECT {ts_sql('ts')} AS ts FROM iaps)
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS purchases FROM t WHERE ts IS NOT NULL GROUP BY 1"""

TOP_K_OUTLIERS_SQL = """SELECT CAST(row_number() OVER (ORDER BY rev) AS INTEGER) AS position, rev
FROM iaps WHERE rev > 3000 ORDER BY rev LIMIT 6"""

INSTALL_COHORT_LTV_SQL = f"""WITH {PREPARED_USERS}, {ACTIVE_SESSIONS},
inst AS (SELECT DISTINCT udid, install_date FROM pu WHERE install_date IS NOT NULL),
b AS (SELECT udid, {date_sql('date')} AS date, rev FROM iaps WHERE {date_sql('date')} IS NOT NULL),
sizes AS (SELECT CAST(date_trunc('week', install_date) AS DATE) AS install_week, count(*) AS installs FROM inst GROUP BY 1),
grid AS (SELECT install_week, installs, CAST(d.day AS INTEGER) AS day FROM sizes, range(0, 31) d(day)),
daily AS (SELECT CAST(date_trunc('week', inst.install_date) AS DATE) AS install_week,
                 greatest(CAST(b.date - inst.install_date AS INTEGER), 0) AS day, sum(b.rev) AS revenue
          FROM b JOIN inst USING (udid) GROUP BY 1, 2),
c AS (SELECT g.install_week, g.day, g.installs, CAST(coalesce(d.revenue, 0) AS BIGINT) AS revenue
      FROM grid g LEFT JOIN daily d ON d.install_week = g.install_week AND d.day = g.day),
last AS (SELECT max(date) AS last_date FROM act)
SELECT install_week, day, installs, revenue,
       CAST(sum(revenue) OVER (PARTITION BY install_week ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_revenue,
       sum(revenue) OVER (PARTITION BY install_week ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / installs AS ltv,
       coalesce(install_week + day + 6 <= last.last_date, false) AS complete
FROM c, last"""

PURCHASE_INTERVALS_SQL = f"""WITH b AS (SELECT udid, {date_sql('date')} AS date, {_PROD_NAMES} AS prod_names FROM iaps
           WHERE udid IS NOT NULL AND {date_sql('date')} IS NOT NULL),
d AS (SELECT DISTINCT udid, date FROM b),
g AS (SELECT udid, date, CAST(date - lag(date) OVER (PARTITION BY udid ORDER BY date) AS INTEGER) AS interval_days FROM d),
f AS (SELECT DISTINCT udid, date, prod_names FROM b)
SELECT f.prod_names, g.interval_days, count(*) AS purchases, count(DISTINCT g.udid) AS buyers
FROM g JOIN f USING (udid, date) WHERE g.interval_days IS NOT NULL GROUP BY 1, 2"""
