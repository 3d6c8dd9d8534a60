"""Declared schemas of the raw telemetry logs, as the exporter delivers them.

Dates and timestamps arrive as text; ids, names and codes are text; counts and
amounts are 64-bit integers.  Readers bind columns by name against these
schemas, so column order in the files does not matter.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("udid", T.StringType()),
        T.StructField("install_date", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("hw_ver", T.StringType()),
        T.StructField("os_ver", T.StringType()),
    ]
)

SESSIONS = T.StructType(
    [
        T.StructField("udid", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("session_num", T.LongType()),
        T.StructField("last_session_termination_type", T.StringType()),
    ]
)

IAPS = T.StructType(
    [
        T.StructField("udid", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("prod_name", T.StringType()),
        T.StructField("prod_type", T.StringType()),
        T.StructField("rev", T.LongType()),
    ]
)

SPENDEVENTS = T.StructType(
    [
        T.StructField("udid", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("story", T.StringType()),
        T.StructField("chapter", T.LongType()),
        T.StructField("spendtype", T.StringType()),
        T.StructField("amount", T.LongType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "sessions": SESSIONS,
    "iaps": IAPS,
    "spendevents": SPENDEVENTS,
}

# Columns a job cannot run without; optional ones are filled with nulls.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("udid", "install_date", "country", "hw_ver"),
    "sessions": ("udid", "ts", "date"),
    "iaps": ("udid", "ts", "date", "prod_name", "rev"),
    "spendevents": ("udid", "ts", "date", "story", "chapter", "amount"),
}


class MissingColumnsError(ValueError):
    """A raw table lacks a column the jobs need."""
