"""Per-user rollups and the segment feature tables.

Each event log is reduced to one row per device by a single fused aggregate
(count, first and last date, sum), which Spark computes partially in every
task before the shuffle, so hot devices do not skew it.  The rollups are then
joined to the distinct device table on ``udid``; every join side holds one
row per key.  The status is derived from the joined rollups, so the event
logs are scanned once for both the segment and the features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions import parse_mdy_date
from playlytics.plans.prepare import (
    distinct_users,
    prepare_sessions,
    prepare_users,
)
from playlytics.plans.segments import CONVERTED, POTENTIAL, status_from_levels
from playlytics.plans.reference_sql import CONVERTED_COLUMNS, FEATURES, POTENTIAL_COLUMNS, date_sql

DEVICE_COLUMNS = ["udid", "install_date", "lang", "country", "hw_ver", "os_ver", "hw_ever_type", "status"]
SESSION_COLUMNS = ["sessions_n", "first_date", "last_date"]
SPEND_COLUMNS = ["total_amount", "spend_count", "spend_first_date", "spend_last_date"]
SPAN_COLUMNS = ["sessions_day", "spend_day", "active_day"]
PURCHASE_COLUMNS = ["total_rev", "iaps_count", "iaps_first_date", "iaps_last_date", "pay_day"]
POTENTIAL_FEATURES = DEVICE_COLUMNS + SESSION_COLUMNS + SPEND_COLUMNS + SPAN_COLUMNS
CONVERTED_FEATURES = POTENTIAL_FEATURES + PURCHASE_COLUMNS

# Currency totals of three known bad Potential devices, removed on request.
KNOWN_BAD_TOTALS = [-13999991, -1000004, -2608]


def user_rollup(events: DataFrame, prefix: str, value: str | None = None, value_name: str | None = None) -> DataFrame:
    """One row per non-null device id: ``{prefix}_count`` rows (all rows,
    including those with unparsable dates), ``{prefix}_first``/``_last``
    parsed dates, and optionally the sum of ``value``."""
    aggs = [
        F.count(F.lit(1)).alias(f"{prefix}_count"),
        F.min("date").alias(f"{prefix}_first"),
        F.max("date").alias(f"{prefix}_last"),
    ]
    if value is not None:
        aggs.append(F.sum(value).alias(value_name or f"{prefix}_{value}"))
    return events.filter(F.col("udid").isNotNull()).groupBy("udid").agg(*aggs)


def session_rollup(typed_sessions: DataFrame) -> DataFrame:
    """Per device: sessions, first and last session date and their span."""
    r = user_rollup(typed_sessions, "s")
    return r.select(
        "udid",
        F.col("s_count").alias("sessions_n"),
        F.col("s_first").alias("first_date"),
        F.col("s_last").alias("last_date"),
        F.datediff("s_last", "s_first").alias("sessions_day"),
    )


def spend_rollup(typed_spend: DataFrame) -> DataFrame:
    r = user_rollup(typed_spend, "e", "amount", "total_amount")
    return r.select(
        "udid",
        "total_amount",
        F.col("e_count").alias("spend_count"),
        F.col("e_first").alias("spend_first_date"),
        F.col("e_last").alias("spend_last_date"),
    )


def purchase_rollup(typed_iaps: DataFrame) -> DataFrame:
    r = user_rollup(typed_iaps, "p", "rev", "total_rev")
    return r.select(
        "udid",
        "total_rev",
        F.col("p_count").alias("iaps_count"),
        F.col("p_first").alias("iaps_first_date"),
        F.col("p_last").alias("iaps_last_date"),
    )


def user_features(users: DataFrame, sessions: DataFrame, iaps: DataFrame, spendevents: DataFrame) -> DataFrame:
    """Every distinct device with its status and all feature columns.

    Counts and sums of devices without events stay null, not 0.  Spans are
    signed whole days; ``pay_day`` is negative when the first purchase
    precedes the first session.
    """
    return typed_user_features(
        prepare_users(users), prepare_sessions(sessions), prepare_purchase_dates(iaps), prepare_spend_events_dates(spendevents)
    )


def typed_user_features(users: DataFrame, sessions: DataFrame, iaps: DataFrame, spendevents: DataFrame) -> DataFrame:
    """:func:`user_features` from tables that are typed already."""
    devices = distinct_users(users)
    s = session_rollup(sessions).drop("sessions_day")
    e = spend_rollup(spendevents)
    p = purchase_rollup(iaps)
    joined = devices.join(s, "udid", "left").join(e, "udid", "left").join(p, "udid", "left")
    level = F.when(F.col("iaps_count").isNotNull(), F.lit(2)).when(F.col("spend_count").isNotNull(), F.lit(1))
    return joined.withColumns(
        {
            "status": status_from_levels(level),
            "sessions_day": F.datediff("last_date", "first_date"),
            "spend_day": F.datediff("spend_last_date", "spend_first_date"),
            "active_day": F.datediff("first_date", "install_date"),
            "pay_day": F.datediff("iaps_first_date", "first_date"),
        }
    ).select(*CONVERTED_FEATURES)


def prepare_spend_events_dates(spendevents: DataFrame) -> DataFrame:
    """The currency log reduced to what the rollups read (id, date, amount)."""
    return spendevents.select("udid", parse_mdy_date("date").alias("date"), "amount")


def prepare_purchase_dates(iaps: DataFrame) -> DataFrame:
    """The purchase log reduced to what the rollups read (id, date, rev)."""
    return iaps.select("udid", parse_mdy_date("date").alias("date"), "rev")


def potential_user_features(features: DataFrame) -> DataFrame:
    """Feature table of Potential devices."""
    return features.filter(F.col("status") == POTENTIAL).select(*POTENTIAL_FEATURES)


def converted_user_features(features: DataFrame) -> DataFrame:
    """Feature table of Converted devices, with purchase columns."""
    return features.filter(F.col("status") == CONVERTED).select(*CONVERTED_FEATURES)


def exclude_totals(features: DataFrame, totals: Sequence[int] = ()) -> DataFrame:
    """Drop devices whose ``total_amount`` equals one of ``totals``; devices
    with a null total stay, and no match removes nothing."""
    totals = list(totals)
    if not totals:
        return features
    return features.filter(~F.coalesce(F.col("total_amount").isin(totals), F.lit(False)))


def spent_before_pay(converted: DataFrame) -> DataFrame:
    """Whether a Converted device's first currency event is on or before its
    first purchase date; null when either date is null."""
    return converted.select("udid", (F.col("spend_first_date") <= F.col("iaps_first_date")).alias("spent_before_pay"))


def activation_lag(features: DataFrame) -> DataFrame:
    """Potential and Converted devices per days from install to first session."""
    return (
        features.filter(F.col("status").isin(POTENTIAL, CONVERTED) & F.col("active_day").isNotNull())
        .groupBy("status", "active_day")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def days_to_first_purchase(converted: DataFrame) -> DataFrame:
    """Converted devices per days from first session to first purchase."""
    return converted.filter(F.col("pay_day").isNotNull()).groupBy("pay_day").agg(F.count(F.lit(1)).alias("users"))


__all__ = [
    "user_rollup",
    "session_rollup",
    "user_features",
    "potential_user_features",
    "converted_user_features",
    "exclude_totals",
    "spent_before_pay",
    "activation_lag",
    "days_to_first_purchase",
]


# DuckDB reference SQL over the raw tables, stating what the jobs return.

USER_SESSION_ROLLUP_SQL = f"""WITH t AS (SELECT udid, {date_sql('date')} AS date FROM sessions WHERE udid IS NOT NULL)
SELECT udid, count(*) AS sessions_n, min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - min(date) AS INTEGER) AS sessions_day
FROM t GROUP BY udid"""

POTENTIAL_USER_FEATURES_SQL = f"""WITH {FEATURES}
SELECT {POTENTIAL_COLUMNS} FROM feat WHERE status = 'Potential'"""

CONVERTED_USER_FEATURES_SQL = f"""WITH {FEATURES}
SELECT {CONVERTED_COLUMNS} FROM feat WHERE status = 'Converted'"""

POTENTIAL_FEATURES_EXCLUDING_TOTALS_SQL = f"""WITH {FEATURES}
SELECT {POTENTIAL_COLUMNS} FROM feat
WHERE status = 'Potential' AND (total_amount IS NULL OR total_amount NOT IN (-13999991, -1000004, -2608))"""

SPENT_BEFORE_PAY_SQL = f"""WITH {FEATURES}
SELECT udid, spend_first_date <= iaps_first_date AS spent_before_pay FROM feat WHERE status = 'Converted'"""

ACTIVATION_LAG_SQL = f"""WITH {FEATURES}
SELECT status, active_day, count(*) AS users FROM feat
WHERE status IN ('Potential', 'Converted') AND active_day IS NOT NULL GROUP BY 1, 2"""

DAYS_TO_FIRST_PURCHASE_SQL = f"""WITH {FEATURES}
SELECT pay_day, count(*) AS users FROM feat WHERE status = 'Converted' AND pay_day IS NOT NULL GROUP BY 1"""

EXPORTED_SEGMENT_FEATURES_SQL = f"""WITH {FEATURES}
SELECT udid, status, install_date, country, sessions_n, total_amount, spend_count, sessions_day, spend_day,
       active_day,
       CASE WHEN status = 'Converted' THEN total_rev END AS total_rev,
       CASE WHEN status = 'Converted' THEN iaps_count END AS iaps_count,
       CASE WHEN status = 'Converted' THEN pay_day END AS pay_day
FROM feat WHERE status IN ('Potential', 'Converted')"""
