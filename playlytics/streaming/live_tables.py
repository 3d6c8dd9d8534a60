"""Live tables kept current by Structured Streaming.

Each ``live_*`` function starts one streaming query over raw log folders,
writes its tables under ``out_dir`` and keeps its progress in
``checkpoint_dir``; restarting with the same folders resumes where the last
committed micro-batch ended.  ``trigger`` is passed to
``DataStreamWriter.trigger`` (``{"availableNow": True}`` processes what has
arrived and stops; ``{"processingTime": "1 minute"}`` runs continuously).

Daily tables are foldered by date, as are the partial results behind them, so
a batch reads and rewrites only the dates it touches.  Per-device tables hold
one row per device; Spark's state store knows each device's current values,
and a batch merges those that it changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlytics.operators import attach_scalars
from playlytics.plans.engagement import active_sessions
from playlytics.plans.prepare import distinct_users, prepare_purchases, prepare_sessions, prepare_users
from playlytics.plans.prepare import quarantine_reason
from playlytics.plans.reference_sql import ACTIVE_SESSIONS
from playlytics.plans.segments import status_from_levels
from playlytics.plans.timing import AWAY_DAYS
from playlytics.streaming.sources import stream_table
from playlytics.streaming.storage import KeyedTable, create_table, read_table, replace_partitions, write_batch

DEFAULT_TRIGGER = {"availableNow": True}
#: Folders of a table with one row per device.  A batch rewrites those that it touches, so
#: make it one for every few million devices; a table keeps the number that it began with.
DEVICE_FOLDERS = 64

PAIRS = "udid string, date date, batch_id long"
DAU = "dau long, date date"
PARTIAL_REVENUE = "udid string, purchases long, revenue long, date date, batch_id long"
REVENUE = "purchases long, payers long, revenue long, date date"
ROLLUP = "udid string, sessions_n long, first_date date, last_date date"
LEVELS = "udid string, level int"
ACTIVE_DATES = "udid string, dates array<date>"
LAPSES = "udid string, last_active date, lapsed_on date, returned_on date"
LAPSE_REPORTS = f"{LAPSES}, withdrawn boolean, batch_id long"
INGESTED = {
    "sessions": "udid string, ts timestamp_ntz, date date, session_num long, active_period string, batch_id long",
    "quarantine": "table_name string, udid string, ts string, date string, reason string, batch_id long",
}


def _start(stream: DataFrame, handler, checkpoint_dir: str, trigger: dict, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler)
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()


def _of_touched_dates(stored: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """The rows of ``stored`` whose date occurs in a micro-batch.  The dates
    are bounded by the calendar, and as a filter they select the folders to read."""
    return stored.filter(F.col("date").isin([r["date"] for r in batch_rows.select("date").distinct().collect()]))


# Daily active devices ----------------------------------------------------------

def live_daily_active_users(
    spark: SparkSession,
    sessions_path: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """DAU per date, exact.  Each batch stores its distinct (date, device)
    pairs and recounts the dates it touched from all pairs of these dates."""
    pairs_path, dau_path = f"{out_dir}/pairs", f"{out_dir}/dau"
    create_table(spark, pairs_path, PAIRS, ("date", "batch_id"))
    create_table(spark, dau_path, DAU, ("date",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs = active_sessions(prepare_sessions(batch)).distinct().persist()
        try:
            write_batch(pairs, pairs_path, batch_id, ("date",))
            touched = _of_touched_dates(read_table(spark, pairs_path, PAIRS), pairs)
            replace_partitions(touched.groupBy("date").agg(F.count_distinct("udid").alias("dau")), dau_path, ["date"])
        finally:
            pairs.unpersist()

    return _start(stream_table(spark, sessions_path, "sessions", max_files_per_trigger), handle, checkpoint_dir, trigger)


def read_live_daily_active_users(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, f"{out_dir}/dau", DAU).select("date", "dau")


# Daily revenue --------------------------------------------------------------------

def live_daily_revenue(
    spark: SparkSession,
    iaps_path: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Purchases, payers and revenue per date.  Each batch stores purchases
    and revenue per date and device and sums up the dates it touched again."""
    partials_path, revenue_path = f"{out_dir}/partials", f"{out_dir}/revenue"
    create_table(spark, partials_path, PARTIAL_REVENUE, ("date", "batch_id"))
    create_table(spark, revenue_path, REVENUE, ("date",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = prepare_purchases(batch).filter(F.col("date").isNotNull())
        partial = typed.groupBy("date", "udid").agg(F.count(F.lit(1)).alias("purchases"), F.sum("rev").alias("revenue")).persist()
        try:
            write_batch(partial, partials_path, batch_id, ("date",))
            touched = _of_touched_dates(read_table(spark, partials_path, PARTIAL_REVENUE), partial)
            daily = touched.groupBy("date").agg(
                F.sum("purchases").alias("purchases"),
                F.count_distinct("udid").alias("payers"),
                F.sum("revenue").alias("revenue"),
            )
            replace_partitions(daily, revenue_path, ["date"])
        finally:
            partial.unpersist()

    return _start(stream_table(spark, iaps_path, "iaps", max_files_per_trigger), handle, checkpoint_dir, trigger)


def read_live_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, f"{out_dir}/revenue", REVENUE).select("date", "purchases", "payers", "revenue")


# Typed session ingest -----------------------------------------------------------

def live_sessions_ingest(
    spark: SparkSession,
    sessions_path: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append usable typed sessions to ``out_dir/sessions`` and unusable raw
    rows, with their reason, to ``out_dir/quarantine``; each batch under its
    own ``batch_id`` partition, so a replay neither loses nor repeats rows."""
    for name, schema in INGESTED.items():
        create_table(spark, f"{out_dir}/{name}", schema, ("batch_id",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", quarantine_reason()).persist()
        try:
            good = prepare_sessions(tagged.filter(F.col("reason").isNull()))
            bad = tagged.filter(F.col("reason").isNotNull()).select(
                F.lit("sessions").alias("table_name"), "udid", "ts", "date", "reason"
            )
            write_batch(good.select("udid", "ts", "date", "session_num", "active_period"), f"{out_dir}/sessions", batch_id)
            write_batch(bad, f"{out_dir}/quarantine", batch_id)
        finally:
            tagged.unpersist()

    return _start(stream_table(spark, sessions_path, "sessions", max_files_per_trigger), handle, checkpoint_dir, trigger)


def read_live_sessions(spark: SparkSession, out_dir: str, table: str = "sessions") -> DataFrame:
    """``sessions``, or the rows in ``quarantine``."""
    return read_table(spark, f"{out_dir}/{table}", INGESTED[table]).drop("batch_id")


# Per-device tables ------------------------------------------------------------------

def _keep_merged(
    current: DataFrame, table: KeyedTable, folders: int, checkpoint_dir: str, trigger: dict, after: Callable[[int], None] | None = None
) -> StreamingQuery:
    """Merge each device's values into ``table`` whenever a micro-batch changes
    them, then call ``after``.  ``current`` is a streaming aggregation by device: in update mode it
    gives whole new values, so merging them twice changes nothing."""
    table.create(folders)

    def handle(changed: DataFrame, batch_id: int) -> None:
        table.merge(changed, batch_id)
        if after:
            after(batch_id)

    return _start(current, handle, checkpoint_dir, trigger, "update")


def live_user_rollup(
    spark: SparkSession,
    sessions_path: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
    folders: int = DEVICE_FOLDERS,
) -> StreamingQuery:
    """Per-device sessions, first and last date, one stored row per device."""
    sessions = prepare_sessions(stream_table(spark, sessions_path, "sessions", max_files_per_trigger))
    rollup = sessions.filter(F.col("udid").isNotNull()).groupBy("udid").agg(
        F.count(F.lit(1)).alias("sessions_n"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return _keep_merged(rollup, KeyedTable(spark, f"{out_dir}/rollup", ROLLUP), folders, checkpoint_dir, trigger)


def read_live_user_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = KeyedTable(spark, f"{out_dir}/rollup", ROLLUP).read().drop("bucket")
    return rows.withColumn("sessions_day", F.datediff("last_date", "first_date"))


def live_segment_status(
    spark: SparkSession,
    users: DataFrame,
    iaps_path: str,
    spendevents_path: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
    folders: int = DEVICE_FOLDERS,
) -> StreamingQuery:
    """Each device's conversion status as purchases and currency events arrive.

    A status only ever rises: a currency event makes a device Potential, a
    purchase Converted.  One query reads both logs and keeps each device's
    highest level, so their order of arrival doesn't matter."""
    distinct_users(prepare_users(users)).select("udid").write.mode("overwrite").parquet(f"{out_dir}/devices")
    seen = [
        stream_table(spark, path, name, max_files_per_trigger).select("udid", F.lit(level).alias("level"))
        for name, path, level in (("iaps", iaps_path, 2), ("spendevents", spendevents_path, 1))
    ]
    levels = seen[0].union(seen[1]).filter(F.col("udid").isNotNull()).groupBy("udid").agg(F.max("level").alias("level"))
    return _keep_merged(levels, KeyedTable(spark, f"{out_dir}/levels", LEVELS), folders, checkpoint_dir, trigger)


def read_live_segment_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every device of the device table with its current status."""
    levels = KeyedTable(spark, f"{out_dir}/levels", LEVELS).read().drop("bucket")
    return spark.read.parquet(f"{out_dir}/devices").join(levels, "udid", "left").select(
        "udid", status_from_levels(F.coalesce("level", F.lit(0))).alias("status")
    )


# Lapsed devices -------------------------------------------------------------------

def lapses(active_dates: DataFrame, quiet_days: int = AWAY_DAYS) -> DataFrame:
    """Each active date after which a device had no session for ``quiet_days``,
    the last of these days, and the date of its return, if any.

    Days count as quiet once any device has been active after them."""
    days = active_dates.select("udid", F.sort_array("dates").alias("dates"))
    each = F.transform("dates", lambda d, i: F.struct(d.alias("last_active"), F.get("dates", i + 1).alias("returned_on")))
    rows = attach_scalars(days.select("udid", F.explode(each).alias("_d")), days.agg(F.max(F.element_at("dates", -1)).alias("_latest")))
    quiet = F.datediff(F.coalesce("_d.returned_on", "_latest"), "_d.last_active") > quiet_days
    return rows.where(quiet).select("udid", "_d.last_active", F.date_add("_d.last_active", quiet_days).alias("lapsed_on"), "_d.returned_on")


def live_lapsed_devices(
    spark: SparkSession,
    sessions_path: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
    folders: int = DEVICE_FOLDERS,
) -> StreamingQuery:
    """Report devices as they lapse, and take reports back when late sessions contradict them.

    Spark's state store keeps each device's active dates, at most one per calendar
    day.  After each micro-batch the lapses that follow from them are compared with those
    reported so far; new and changed ones are added to ``reports``, and those that no
    longer hold are added again as withdrawn.  Time passes with the log,
    so devices that send nothing lapse too.  A batch reads the table of devices
    once; trigger it as often as offers go out."""
    sessions = active_sessions(prepare_sessions(stream_table(spark, sessions_path, "sessions", max_files_per_trigger)))
    dates = sessions.groupBy("udid").agg(F.collect_set("date").alias("dates"))
    table = KeyedTable(spark, f"{out_dir}/active_dates", ACTIVE_DATES)
    create_table(spark, f"{out_dir}/reports", LAPSE_REPORTS, ("batch_id",))

    def report(batch_id: int) -> None:
        reported = _standing(read_table(spark, f"{out_dir}/reports", LAPSE_REPORTS).where(F.col("batch_id") < batch_id))
        now = lapses(table.read())
        same = now["returned_on"].eqNullSafe(reported["returned_on"])
        new = now.join(reported, (now["udid"] == reported["udid"]) & (now["last_active"] == reported["last_active"]) & same, "left_anti")
        gone = reported.join(now, ["udid", "last_active"], "left_anti").select(new.columns)
        changes = new.withColumn("withdrawn", F.lit(False)).union(gone.withColumn("withdrawn", F.lit(True)))
        write_batch(changes, f"{out_dir}/reports", batch_id)

    return _keep_merged(dates, table, folders, checkpoint_dir, trigger, report)


def _standing(reports: DataFrame) -> DataFrame:
    """The latest report on each lapse, without those withdrawn."""
    latest = reports.groupBy("udid", "last_active").agg(F.max_by(F.struct("lapsed_on", "returned_on", "withdrawn"), "batch_id").alias("_r"))
    return latest.where("not _r.withdrawn").select("udid", "last_active", "_r.lapsed_on", "_r.returned_on")


def read_live_lapsed_devices(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lapses that stand, as reported."""
    return _standing(read_table(spark, f"{out_dir}/reports", LAPSE_REPORTS))


LAPSED_DEVICES_SQL = f"""WITH {ACTIVE_SESSIONS},
day AS (SELECT DISTINCT udid, date FROM act),
gap AS (SELECT udid, date, lead(date) OVER (PARTITION BY udid ORDER BY date) AS next, (SELECT max(date) FROM day) AS latest FROM day)
SELECT udid, date AS last_active, date + 14 AS lapsed_on, next AS returned_on
FROM gap WHERE coalesce(next, latest) > date + 14"""
