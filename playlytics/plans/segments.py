"""Conversion segments of devices.

A device is ``Converted`` when any purchase row carries its id, otherwise
``Potential`` when any currency-event row does, otherwise ``No Converted``.
The activity level of each id is one aggregate over the union of the two
event logs (partial aggregation first, so a hot device costs one row per
task), joined once to the distinct device table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.operators import dimension_shares, long_by_dimension, shares_within
from playlytics.plans.prepare import distinct_users, prepare_users
from playlytics.plans.reference_sql import SEGMENTS

CONVERTED = "Converted"
POTENTIAL = "Potential"
NOT_CONVERTED = "No Converted"
STATUSES = (CONVERTED, POTENTIAL, NOT_CONVERTED)


def status_from_levels(level) -> F.Column:
    """Status label from an activity level: 2 purchase, 1 currency event."""
    return (
        F.when(level >= 2, F.lit(CONVERTED))
        .when(level >= 1, F.lit(POTENTIAL))
        .otherwise(F.lit(NOT_CONVERTED))
    )


def activity_levels(iaps: DataFrame, spendevents: DataFrame) -> DataFrame:
    """One row per event device id with its highest activity level."""
    events = iaps.select("udid", F.lit(2).alias("_level")).unionByName(
        spendevents.select("udid", F.lit(1).alias("_level"))
    )
    return events.filter(F.col("udid").isNotNull()).groupBy("udid").agg(F.max("_level").alias("_level"))


def segment_users(users: DataFrame, iaps: DataFrame, spendevents: DataFrame) -> DataFrame:
    """Every distinct device of ``users`` with its prepared columns and status."""
    devices = distinct_users(prepare_users(users))
    levels = activity_levels(iaps, spendevents)
    return devices.join(levels, "udid", "left").select(
        *devices.columns, status_from_levels(F.col("_level")).alias("status")
    )


def conversion_rate(segmented: DataFrame) -> DataFrame:
    """Devices per status and their share of all devices."""
    counts = segmented.groupBy("status").agg(F.count(F.lit(1)).alias("users"))
    return shares_within(counts, [], "users", "share")


def potential_ids(iaps: DataFrame, spendevents: DataFrame) -> DataFrame:
    """Distinct currency-event device ids that never appear in purchases."""
    spenders = spendevents.select("udid").filter(F.col("udid").isNotNull()).distinct()
    payers = iaps.select("udid").filter(F.col("udid").isNotNull()).distinct()
    return spenders.join(payers, "udid", "left_anti")


def conversion_by_device_family(segmented: DataFrame) -> DataFrame:
    """Devices, converted devices and conversion rate per hardware family."""
    return segmented.groupBy("hw_ever_type").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("status") == CONVERTED).alias("converted"),
    ).withColumn("conversion_rate", F.col("converted") / F.col("users"))


def installs_by_date(segmented: DataFrame) -> DataFrame:
    """Devices per status and install date (null install date its own group)."""
    return segmented.groupBy("status", "install_date").agg(F.count(F.lit(1)).alias("users"))


def segment_attribute_shares(segmented: DataFrame) -> DataFrame:
    """Share of each status's devices by language, country, hardware family
    and OS version."""
    return dimension_shares(segmented, ["status"], ["lang", "country", "hw_ever_type", "os_ver"], "users")


RAW_ATTRIBUTES = ["lang", "country", "hw_ver", "os_ver"]


def device_attribute_shares(users: DataFrame) -> DataFrame:
    """Share of all devices by each raw attribute value, before any cleaning;
    missing cells (null or the text ``NA``) are left out."""
    devices = users.select("udid", *RAW_ATTRIBUTES).distinct()
    present = long_by_dimension(devices, [], RAW_ATTRIBUTES).where("value <> 'NA'")
    counts = present.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("users"))
    return shares_within(counts, ["dimension"], "users", "share")


# DuckDB reference SQL over the raw tables, stating what the jobs return.

SEGMENT_USERS_SQL = f"""WITH {SEGMENTS}
SELECT * FROM seg"""

CONVERSION_RATE_SQL = f"""WITH {SEGMENTS}
SELECT status, count(*) AS users, count(*) / (SELECT count(DISTINCT udid) FROM users) AS share
FROM seg GROUP BY status"""

POTENTIAL_IDS_SQL = """SELECT DISTINCT udid FROM spendevents
WHERE udid IS NOT NULL AND udid NOT IN (SELECT udid FROM iaps WHERE udid IS NOT NULL)"""

CONVERSION_BY_DEVICE_FAMILY_SQL = f"""WITH {SEGMENTS}
SELECT hw_ever_type, count(*) AS users, count(*) FILTER (WHERE status = 'Converted') AS converted,
       count(*) FILTER (WHERE status = 'Converted') / count(*) AS conversion_rate
FROM seg GROUP BY hw_ever_type"""

INSTALLS_BY_DATE_SQL = f"""WITH {SEGMENTS}
SELECT status, install_date, count(*) AS users FROM seg GROUP BY 1, 2"""

SEGMENT_ATTRIBUTE_SHARES_SQL = f"""WITH {SEGMENTS},
long AS (SELECT status, 'lang' AS dimension, lang AS value FROM seg
  UNION ALL SELECT status, 'country', country FROM seg
  UNION ALL SELECT status, 'hw_ever_type', hw_ever_type FROM seg
  UNION ALL SELECT status, 'os_ver', os_ver FROM seg)
SELECT status, dimension, value, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY status, dimension) AS share
FROM long GROUP BY 1, 2, 3"""

DEVICE_ATTRIBUTE_SHARES_SQL = """WITH long AS (
  SELECT udid, 'lang' AS dimension, lang AS value FROM users
  UNION ALL SELECT udid, 'country', country FROM users
  UNION ALL SELECT udid, 'hw_ver', hw_ver FROM users
  UNION ALL SELECT udid, 'os_ver', os_ver FROM users)
SELECT dimension, value, count(DISTINCT udid) AS users,
       count(DISTINCT udid) / sum(count(DISTINCT udid)) OVER (PARTITION BY dimension) AS share
FROM long WHERE value IS NOT NULL AND value <> 'NA' GROUP BY 1, 2"""

SEGMENT_STATUS_SQL = f"""WITH {SEGMENTS}
SELECT udid, status FROM seg"""
