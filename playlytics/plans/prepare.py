"""Typing and cleaning of the raw logs.

Each ``prepare_*`` function keeps one output row per input row (repeated rows
included), parses the exporter's date and time text, and derives the calendar
and text columns the metrics group by.  All work is column expressions in one
projection; the only extra pass is the table-wide chapter mean used to repair
impossible chapters, a one-row aggregate attached with a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions import (
    before_first,
    decimal_label,
    fill_null_text,
    first_parts,
    normalize_codes,
    parse_mdy_date,
    parse_mdy_timestamp,
    time_of_day,
    two_digit,
    weekday_label,
    year_month,
)
from playlytics.operators.scalars import attach_scalars
from playlytics.plans.reference_sql import PREPARED_SPEND, PREPARED_USERS, date_sql, ts_sql

# Country codes the store reports for unknown locations, mapped to "NA".
JUNK_COUNTRY_CODES = ["_C", "_P", "_U", "15"]
# Chapters above this are impossible and get the table-wide mean chapter.
MAX_CHAPTER = 80


def prepare_users(users: DataFrame, junk_codes=JUNK_COUNTRY_CODES, unknown: str = "NA") -> DataFrame:
    """Type the device table.

    ``install_date`` is parsed; ``country`` null, blank or junk becomes
    ``unknown``; null ``lang`` and ``os_ver`` become ``unknown``;
    ``hw_ever_type`` is the hardware family before the first comma of
    ``hw_ver``.  One row per input row.
    """
    return users.select(
        "udid",
        parse_mdy_date("install_date").alias("install_date"),
        fill_null_text("lang", unknown).alias("lang"),
        normalize_codes("country", junk_codes, unknown).alias("country"),
        "hw_ver",
        fill_null_text("os_ver", unknown).alias("os_ver"),
        before_first("hw_ver", ",").alias("hw_ever_type"),
    )


def distinct_users(prepared_users: DataFrame) -> DataFrame:
    """One row per device id.  Repeated device rows are exact copies, so any
    copy represents the device."""
    return prepared_users.dropDuplicates(["udid"])


def typed_times(table: DataFrame) -> DataFrame:
    """A raw table with its dates and times parsed, null where they can't be, and all else as it is."""
    parsers = {"install_date": parse_mdy_date, "date": parse_mdy_date, "ts": parse_mdy_timestamp}
    return table.withColumns({c: parse(c) for c, parse in parsers.items() if c in table.columns})


def prepare_sessions(sessions: DataFrame) -> DataFrame:
    """Type the session log: parse ``ts`` and ``date`` independently, drop the
    always-empty termination column, add time, hour, month, day and the
    ``yyyy-MM`` calendar month ``active_period``."""
    ts = parse_mdy_timestamp("ts")
    date = parse_mdy_date("date")
    return (
        sessions.select("udid", ts.alias("ts"), date.alias("date"), "session_num")
        .withColumns(
            {
                "time": time_of_day("ts"),
                "hour": two_digit(F.hour("ts")),
                "month": two_digit(F.month("date")),
                "day": two_digit(F.dayofmonth("date")),
                "active_period": year_month("date"),
            }
        )
    )


def prepare_purchases(iaps: DataFrame) -> DataFrame:
    """Type the purchase log: times and dates, hour, day, weekday, calendar
    month and the product family ``prod_names`` (first three ``_`` parts)."""
    ts = parse_mdy_timestamp("ts")
    date = parse_mdy_date("date")
    return (
        iaps.select(
            "udid", ts.alias("ts"), date.alias("date"), "prod_name", "prod_type", "rev"
        ).withColumns(
            {
                "time": time_of_day("ts"),
                "hour": two_digit(F.hour("ts")),
                "day": two_digit(F.dayofmonth("ts")),
                "weekday": weekday_label("date"),
                "weekday_num": F.dayofweek("date"),
                "period": year_month("date"),
                "prod_names": first_parts("prod_name", "_", 3),
            }
        )
    )


def chapter_mean(spendevents: DataFrame) -> DataFrame:
    """One-row table with the mean raw chapter over every row of the log."""
    return spendevents.agg(F.avg(F.col("chapter").cast("double")).alias("_chapter_mean"))


def prepare_spend_events(spendevents: DataFrame, max_chapter: int = MAX_CHAPTER) -> DataFrame:
    """Type the currency log and repair impossible chapters.

    ``chapter`` becomes a double; values above ``max_chapter`` are replaced by
    the mean chapter of the whole table, outliers included.  ``story_chapter``
    labels the event as story, underscore, chapter.
    """
    mean = chapter_mean(spendevents)
    ts = parse_mdy_timestamp("ts")
    date = parse_mdy_date("date")
    chapter = F.col("chapter").cast("double")
    repaired = F.when(chapter > max_chapter, F.col("_chapter_mean")).otherwise(chapter)
    return (
        attach_scalars(spendevents, mean)
        .select(
            "udid",
            ts.alias("ts"),
            date.alias("date"),
            "story",
            repaired.alias("chapter"),
            "spendtype",
            "amount",
        )
        .withColumns(
            {
                "time": time_of_day("ts"),
                "hour": two_digit(F.hour("ts")),
                "story_chapter": F.concat("story", F.lit("_"), decimal_label("chapter")),
            }
        )
    )


def usable(typed_events: DataFrame) -> DataFrame:
    """Rows every metric can use: a device id, a date and a timestamp."""
    return typed_events.filter(
        F.col("udid").isNotNull() & F.col("date").isNotNull() & F.col("ts").isNotNull()
    )


def quarantine_reason() -> F.Column:
    """The first failing test of a raw event row, or null when it passes."""
    return (
        F.when(F.col("udid").isNull(), F.lit("null_udid"))
        .when(parse_mdy_date("date").isNull(), F.lit("bad_date"))
        .when(parse_mdy_timestamp("ts").isNull(), F.lit("bad_ts"))
    )


def quarantine_rows(raw_events: dict[str, DataFrame]) -> DataFrame:
    """Raw event rows no metric can use, with the table and the first reason
    (``null_udid``, ``bad_date``, ``bad_ts``).  Repeated rows each appear."""
    parts = []
    for name, df in raw_events.items():
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                "udid",
                "ts",
                "date",
                quarantine_reason().alias("reason"),
            ).filter(F.col("reason").isNotNull())
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB reference SQL over the raw tables, stating what the jobs return.

PREPARE_USERS_SQL = f"""WITH {PREPARED_USERS}
SELECT * FROM pu"""

PREPARE_SESSIONS_SQL = f"""WITH t AS (
  SELECT udid, {ts_sql('ts')} AS ts, {date_sql('date')} AS date, session_num FROM sessions)
SELECT udid, ts, date, session_num, strftime(ts, '%H:%M:%S') AS time, strftime(ts, '%H') AS hour,
       strftime(date, '%m') AS month, strftime(date, '%d') AS day, strftime(date, '%Y-%m') AS active_period
FROM t"""

PREPARE_PURCHASES_SQL = f"""WITH t AS (
  SELECT udid, {ts_sql('ts')} AS ts, {date_sql('date')} AS date, prod_name, prod_type, rev FROM iaps)
SELECT udid, ts, date, prod_name, prod_type, rev, strftime(ts, '%H:%M:%S') AS time, strftime(ts, '%H') AS hour,
       strftime(ts, '%d') AS day, strftime(date, '%a') AS weekday, CAST(dayofweek(date) + 1 AS INTEGER) AS weekday_num,
       strftime(date, '%Y-%m') AS period,
       split_part(prod_name, '_', 1) || '_' || split_part(prod_name, '_', 2) || '_' || split_part(prod_name, '_', 3)
         AS prod_names
FROM t"""

PREPARE_SPEND_EVENTS_SQL = f"""WITH {PREPARED_SPEND}
SELECT udid, ts, date, story, chapter, spendtype, amount, strftime(ts, '%H:%M:%S') AS time,
       strftime(ts, '%H') AS hour, story_chapter
FROM pe2"""

QUARANTINE_BAD_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{name}' AS table_name, udid, ts, date,
       CASE WHEN udid IS NULL THEN 'null_udid' WHEN {date_sql('date')} IS NULL THEN 'bad_date'
            WHEN {ts_sql('ts')} IS NULL THEN 'bad_ts' END AS reason FROM {name}) WHERE reason IS NOT NULL"""
    for name in ("sessions", "iaps", "spendevents")
)

USABLE_SESSIONS_SQL = f"""SELECT * FROM (
  SELECT udid, {ts_sql('ts')} AS ts, {date_sql('date')} AS date, session_num,
         strftime({date_sql('date')}, '%Y-%m') AS active_period FROM sessions)
WHERE udid IS NOT NULL AND ts IS NOT NULL AND date IS NOT NULL"""
