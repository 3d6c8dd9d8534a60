"""The order in which players go through stories before they first buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions import parse_mdy_timestamp
from playlytics.operators import attach_scalars
from playlytics.plans.reference_sql import ts_sql

#: Share of the buyers that must have taken a path.
LEAST_SHARE = 0.01


def stories_before_purchase(typed_iaps: DataFrame, spendevents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The buyers (udid), and the distinct minutes in which each was in a story (udid, story, ts) up to its first purchase."""
    buyers = typed_iaps.where("udid is not null and ts is not null").groupBy("udid").agg(F.min("ts").alias("_bought"))
    minutes = spendevents.select("udid", "story", parse_mdy_timestamp("ts").alias("ts")).where("udid is not null and ts is not null").distinct()
    return buyers.select("udid"), minutes.join(buyers, "udid").where("ts <= _bought").drop("_bought")


def story_paths(buyers: DataFrame, minutes: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Paths of two or three stories that at least ``least_share`` of the buyers
    took (both tables written, as they are read several times).

    A device goes from one story to another if it is in the second after it was in the
    first.  For each pair the earliest such minute is kept: whatever can follow
    the pair can follow from there.  So a longer path needs no list of a device's
    events, and only frequent pairs are tried."""
    total = buyers.agg(F.count(F.lit(1)).alias("_all"))
    frequent = lambda counted: attach_scalars(counted, total).where(F.col("buyers") >= least_share * F.col("_all"))
    took = F.count(F.lit(1)).alias("buyers")
    first = minutes.groupBy("udid", F.col("story").alias("story_1")).agg(F.min("ts").alias("_since"))

    def onward(reached: DataFrame, last: str, new: str) -> DataFrame:
        """For each path in ``reached``, the earliest minute in each other story after it."""
        following = reached.join(minutes.withColumnRenamed("story", new), "udid").where((F.col("ts") > F.col("_since")) & (F.col(new) != F.col(last)))
        return following.groupBy(*(c for c in following.columns if c not in ("_since", "ts"))).agg(F.min("ts").alias("_since"))

    pairs = onward(first, "story_1", "story_2")
    known = frequent(pairs.groupBy("story_1", "story_2").agg(took))
    triples = onward(pairs.join(F.broadcast(known.select("story_1", "story_2")), ["story_1", "story_2"]), "story_2", "story_3")
    longer = frequent(triples.groupBy("story_1", "story_2", "story_3").agg(took))
    paths = known.withColumn("story_3", F.lit(None).cast("string")).unionByName(longer)
    return paths.select("story_1", "story_2", "story_3", "buyers", (F.col("buyers") / F.col("_all")).alias("share"))


# DuckDB reference SQL over the raw tables.
STORY_PATHS_SQL = f"""WITH buyer AS (
  SELECT udid, min({ts_sql('ts')}) AS bought FROM iaps WHERE udid IS NOT NULL AND {ts_sql('ts')} IS NOT NULL GROUP BY udid),
seen AS (SELECT DISTINCT udid, story, {ts_sql('e.ts')} AS ts FROM spendevents e JOIN buyer USING (udid) WHERE {ts_sql('e.ts')} <= bought),
path AS (
  SELECT DISTINCT a.udid, a.story AS story_1, b.story AS story_2, NULL AS story_3
  FROM seen a JOIN seen b ON a.udid = b.udid AND a.ts < b.ts AND a.story <> b.story
  UNION ALL
  SELECT DISTINCT a.udid, a.story, b.story, c.story
  FROM seen a JOIN seen b ON a.udid = b.udid AND a.ts < b.ts AND a.story <> b.story
            JOIN seen c ON c.udid = b.udid AND b.ts < c.ts AND b.story <> c.story)
SELECT story_1, story_2, story_3, count(*) AS buyers, count(*) / (SELECT count(*) FROM buyer) AS share
FROM path GROUP BY 1, 2, 3 HAVING count(*) >= 0.01 * (SELECT count(*) FROM buyer)"""
