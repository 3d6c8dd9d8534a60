"""Days on which activity or revenue was far from what to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.operators import attach_scalars
from playlytics.plans.engagement import daily_active_users
from playlytics.plans.monetization import daily_revenue

#: Days before and after a date that tell its level.
AROUND_DAYS = 7
#: How many times the usual deviation makes a day unusual.
UNUSUAL = 6


def unusual_days(typed_sessions: DataFrame, typed_iaps: DataFrame) -> DataFrame:
    """DAU and revenue of every date, what the weeks around it and its weekday
    suggest, and whether it is far from that.

    Medians keep single spikes out of what is expected.  The logs are reduced to one row
    per metric and date first; all else works on these few rows."""
    dau = daily_active_users(typed_sessions).select(F.lit("dau").alias("metric"), "date", F.col("dau").alias("value"))
    revenue = daily_revenue(typed_iaps).select(F.lit("revenue").alias("metric"), "date", F.col("revenue").alias("value"))
    known = dau.union(revenue)
    span = known.where("metric = 'dau'").agg(F.min("date").alias("_first"), F.max("date").alias("_last")).where("_first is not null")
    dates = span.select(F.explode(F.sequence("_first", "_last")).alias("date"))
    every = dates.withColumn("metric", F.explode(F.array(F.lit("dau"), F.lit("revenue"))))
    values = every.join(known, ["metric", "date"], "left").select("metric", "date", F.coalesce("value", F.lit(0)).cast("long").alias("value"))
    near = F.explode(F.array(*(F.lit(k) for k in range(-AROUND_DAYS, AROUND_DAYS + 1) if k)))
    around = values.withColumn("_k", near).select("metric", F.date_add("date", F.col("_k")).alias("date"), F.col("value").alias("_near"))
    levels = around.groupBy("metric", "date").agg(F.percentile("_near", F.lit(0.5)).alias("_level"))
    days = values.join(levels, ["metric", "date"], "left").withColumn("_weekday", F.dayofweek("date"))
    factors = days.where("_level > 0").groupBy("metric", "_weekday").agg(F.percentile(F.col("value") / F.col("_level"), F.lit(0.5)).alias("_factor"))
    expected = F.col("_level") * F.col("_factor")
    days = days.join(factors, ["metric", "_weekday"], "left").withColumn("expected", expected)
    deviation = F.round((F.col("value") - F.col("expected")) / F.sqrt("expected"), 6)
    days = days.withColumn("deviation", F.when(F.col("expected") > 0, deviation))
    usual = days.groupBy("metric").agg(F.percentile(F.abs("deviation"), F.lit(0.5)).alias("_usual"))
    return days.join(usual, "metric").select(
        "metric", "date", "value", "expected", "deviation", F.coalesce(F.abs("deviation") > UNUSUAL * F.col("_usual"), F.lit(False)).alias("unusual")
    )
