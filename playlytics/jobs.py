"""Runnable jobs: each takes a Spark session and a delivery folder holding
``users``, ``sessions``, ``iaps`` and ``spendevents`` (Parquet) and returns
the job's result as a DataFrame.

Jobs that persist a table write it under a fresh run folder of the shared
checkpoint location (see :mod:`playlytics.workspace`) and return the table
read back, so downstream work starts from the written data.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playlytics.operators import dealt_in_order, numbered
from playlytics.plans import active_ranges, anomalies, chance, device_days, forecast, lockstep, paths
from playlytics.plans import content, distributions, engagement, features, monetization, prepare, quality
from playlytics.plans import models, retention, segments, timing
from playlytics import streaming
from playlytics.sources import RAW_SCHEMAS, read_csv, read_game_tables, write_csv
from playlytics.sources.tables import table_path
from playlytics.streaming import live_tables
from playlytics.workspace import checkpoint_root, run_folder

_log = logging.getLogger("playlytics")


#: Session setting that names the format of the delivery: parquet (the default) or csv.
INPUT_FORMAT = "spark.playlytics.inputFormat"


#: Tables that the nightly run writes at the same time.
TABLES_AT_ONCE = 4

#: Columns of a whole delivery in one table.
DELIVERY_COLUMNS = [
    "table_name", "udid", "ts", "date", "lang", "country", "hw_ver", "os_ver", "session_num", "prod_name", "prod_type", "rev",
    "story", "chapter", "spendtype", "amount",
]


def _tables(spark: SparkSession, root: str):
    return read_game_tables(spark, root, spark.conf.get(INPUT_FORMAT, "parquet"))


def _write_parquet(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    path = f"{run_folder(spark, job)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _features(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return features.user_features(t.users, t.sessions, t.iaps, t.spendevents)


def _segmented(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return segments.segment_users(t.users, t.iaps, t.spendevents)


def _spend_and_segments(spark: SparkSession, root: str, job: str) -> tuple[DataFrame, DataFrame]:
    """The typed currency log, and each device's status as a written table."""
    statuses = _write_parquet(spark, _segmented(spark, root).select("udid", "status"), job, "statuses")
    return prepare.prepare_spend_events(_tables(spark, root).spendevents), statuses


# Typed tables ---------------------------------------------------------------

def prepare_users(spark: SparkSession, root: str) -> DataFrame:
    """Typed device table, written and read back."""
    return _write_parquet(spark, prepare.prepare_users(_tables(spark, root).users), "prepare_users", "users")


def prepare_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Typed session log, written and read back.

    The numbers of rows whose time or date can't be parsed are counted during
    the write, logged, and stored beside the table as ``unparsable``."""
    folder = run_folder(spark, "prepare_sessions")
    counts = Observation()
    typed = prepare.prepare_sessions(_tables(spark, root).sessions)
    typed.observe(
        counts, F.count_if(F.col("ts").isNull()).alias("bad_ts"), F.count_if(F.col("date").isNull()).alias("bad_date")
    ).write.parquet(f"{folder}/sessions")
    bad = (counts.get["bad_ts"], counts.get["bad_date"])
    spark.createDataFrame([bad], "bad_ts long, bad_date long").write.parquet(f"{folder}/unparsable")
    _log.info("prepare_sessions: %d unparsable ts, %d unparsable date (in %s/unparsable)", *bad, folder)
    return spark.read.parquet(f"{folder}/sessions")


def load_csv_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The four tables of a folder of headed CSV files, each written as a typed
    table, and all their rows together; ``table_name`` tells them apart."""
    folder = run_folder(spark, "load_csv_delivery")
    loaded = []
    for name, table in read_game_tables(spark, root, "csv").as_dict().items():
        prepare.typed_times(table).write.parquet(f"{folder}/{name}")
        loaded.append(spark.read.parquet(f"{folder}/{name}").withColumn("table_name", F.lit(name)))
    users, *events = loaded
    rows = users.withColumnRenamed("install_date", "date")
    for table in events:
        rows = rows.unionByName(table, allowMissingColumns=True)
    return rows.select(*DELIVERY_COLUMNS)


def prepare_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Typed purchase log, written and read back."""
    return _write_parquet(spark, prepare.prepare_purchases(_tables(spark, root).iaps), "prepare_purchases", "iaps")


def prepare_spend_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed currency log with repaired chapters, written and read back."""
    return _write_parquet(
        spark, prepare.prepare_spend_events(_tables(spark, root).spendevents), "prepare_spend_events", "spendevents"
    )


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Unusable event rows, written to their own table next to the usable
    typed tables; returns the quarantine table."""
    t = _tables(spark, root)
    folder = run_folder(spark, "quarantine_bad_rows")
    prepare.usable(prepare.prepare_sessions(t.sessions)).write.parquet(f"{folder}/sessions")
    prepare.usable(prepare.prepare_purchases(t.iaps)).write.parquet(f"{folder}/iaps")
    prepare.usable(prepare.prepare_spend_events(t.spendevents)).write.parquet(f"{folder}/spendevents")
    raw = {"sessions": t.sessions, "iaps": t.iaps, "spendevents": t.spendevents}
    prepare.quarantine_rows(raw).write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


# Quality ------------------------------------------------------------------------

def validate_game_tables(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality report per raw table: rows, null device ids, unparsable
    dates and times, unknown devices and repeated rows."""
    return quality.validate_game_tables(_tables(spark, root).as_dict())


def profile_schema(spark: SparkSession, root: str) -> DataFrame:
    """Column inventory of the raw tables: type, row count and distinct values per column."""
    return quality.profile_schema(_tables(spark, root).as_read())


def profile_missing(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells per raw column, true nulls counted apart from blank and NA text."""
    return quality.profile_missing(_tables(spark, root).as_read())


def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, quartiles, mean, maximum and missing count of each raw numeric column."""
    return quality.profile_numeric(_tables(spark, root).as_dict())


def profile_categorical(spark: SparkSession, root: str) -> DataFrame:
    """The six commonest values of each raw text column, with their counts."""
    return quality.profile_categorical(_tables(spark, root).as_dict())


def extreme_values(spark: SparkSession, root: str) -> DataFrame:
    """The highest and lowest values of revenue, chapter and currency amount, with their frequencies."""
    return quality.raw_extreme_values(_tables(spark, root).as_dict())


# Segments -------------------------------------------------------------------------

def segment_users(spark: SparkSession, root: str) -> DataFrame:
    """Segmented device table, written and read back."""
    return _write_parquet(spark, _segmented(spark, root), "segment_users", "segment_users")


def conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Devices and share of all devices in each conversion status."""
    return segments.conversion_rate(_segmented(spark, root))


def potential_ids(spark: SparkSession, root: str) -> DataFrame:
    """Devices with currency events but no purchase, from the event logs alone."""
    t = _tables(spark, root)
    return segments.potential_ids(t.iaps, t.spendevents)


def conversion_by_device_family(spark: SparkSession, root: str) -> DataFrame:
    """Devices, converted devices and conversion rate per hardware family."""
    return segments.conversion_by_device_family(_segmented(spark, root))


def installs_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Installs per install date and conversion status."""
    return segments.installs_by_date(_segmented(spark, root))


def segment_attribute_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each status's devices by language, country, hardware family and OS version."""
    return segments.segment_attribute_shares(_segmented(spark, root))


# Engagement ---------------------------------------------------------------------

def _typed_sessions(spark: SparkSession, root: str) -> DataFrame:
    return prepare.prepare_sessions(_tables(spark, root).sessions)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """DAU: distinct devices with a session on each date."""
    return engagement.daily_active_users(_typed_sessions(spark, root))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """MAU: distinct devices with a session in each calendar month."""
    return engagement.monthly_active_users(_typed_sessions(spark, root))


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """WAU: distinct devices with a session in each Monday-to-Sunday week."""
    return engagement.weekly_active_users(_typed_sessions(spark, root))


def stickiness(spark: SparkSession, root: str) -> DataFrame:
    """Each day's DAU over the MAU of its own calendar month."""
    return engagement.stickiness(_typed_sessions(spark, root))


def trailing_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per date: DAU and distinct devices active in the trailing 7 and 28 days."""
    return engagement.trailing_active_users(_typed_sessions(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """DAU estimated with HyperLogLog++ sketches, for session logs too large for exact counts."""
    return engagement.approx_daily_active_users(_typed_sessions(spark, root))


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """MAU estimated with HyperLogLog++ sketches."""
    return engagement.approx_monthly_active_users(_typed_sessions(spark, root))


def session_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and distinct devices per hour of day."""
    return engagement.session_hour_profile(_typed_sessions(spark, root))


def active_users_any_range(spark: SparkSession, root: str) -> DataFrame:
    """Active devices per country for every range of dates, from stored daily summaries."""
    t = _tables(spark, root)
    summaries = active_ranges.daily_summaries(prepare.prepare_sessions(t.sessions), t.users)
    return active_ranges.active_in_every_range(_write_parquet(spark, summaries, "active_users_any_range", "summaries"))


def dau_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Daily active devices per store country."""
    t = _tables(spark, root)
    return engagement.dau_by_country(prepare.prepare_sessions(t.sessions), t.users)


# Retention ----------------------------------------------------------------------

def assign_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Every usable session with its month and its device's first-session month."""
    sessions = _typed_sessions(spark, root)
    cohorts = _write_parquet(spark, retention.device_cohorts(sessions), "assign_cohorts", "cohorts")
    return retention.assign_cohorts(sessions, cohorts)


def cohort_counts(spark: SparkSession, root: str) -> DataFrame:
    """Active devices per first-session cohort and month, with period number and month offset."""
    return retention.cohort_counts(_typed_sessions(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention per first-session cohort, long form: active devices over cohort size."""
    return retention.cohort_retention(_typed_sessions(spark, root))


def retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Retention with cohort periods as rows and one column per cohort."""
    # The pivot reads its input twice, first for the names of the columns.
    long = retention.cohort_retention(_typed_sessions(spark, root))
    return retention.retention_matrix(_write_parquet(spark, long, "retention_matrix", "long"))


def cohort_retention_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Monthly first-session cohort retention split by conversion status."""
    t = _tables(spark, root)
    seg = segments.segment_users(t.users, t.iaps, t.spendevents)
    return retention.cohort_retention_by_status(prepare.prepare_sessions(t.sessions), seg)


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and payers per cohort and purchase month, with cumulative revenue per cohort device."""
    t = _tables(spark, root)
    return retention.cohort_revenue(prepare.prepare_sessions(t.sessions), prepare.prepare_purchases(t.iaps))


def day_n_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each install date's devices with a session 1, 7 and 30 days after install."""
    t = _tables(spark, root)
    return retention.day_n_retention(prepare.prepare_sessions(t.sessions), t.users)


def session_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days between each device's consecutive active days, per conversion status."""
    t = _tables(spark, root)
    seg = segments.segment_users(t.users, t.iaps, t.spendevents)
    return retention.session_gaps(prepare.prepare_sessions(t.sessions), seg)


# Monetization -------------------------------------------------------------------

def paying_user_rate(spark: SparkSession, root: str) -> DataFrame:
    """PUR: distinct paying devices per month over that month's MAU."""
    t = _tables(spark, root)
    return monetization.paying_user_rate(prepare.prepare_purchases(t.iaps), prepare.prepare_sessions(t.sessions))


def arppu(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per paying device over the whole period."""
    return monetization.arppu(_tables(spark, root).iaps)


def arpu(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per device with a session over the whole period."""
    t = _tables(spark, root)
    return monetization.arpu(t.iaps, t.sessions)


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, paying devices and revenue per date."""
    return monetization.daily_revenue(prepare.prepare_purchases(_tables(spark, root).iaps))


def revenue_by_product_family(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, paying devices and revenue per product family."""
    return monetization.revenue_by_product_family(_tables(spark, root).iaps)


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Paying devices, purchases and revenue per store country."""
    t = _tables(spark, root)
    return monetization.revenue_by_country(t.iaps, t.users)


def approx_payers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated paying devices (HyperLogLog++) and exact revenue per store country."""
    t = _tables(spark, root)
    return monetization.approx_payers_by_country(t.iaps, t.users)


def install_cohort_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative revenue per installed device by days since install, per install week."""
    t = _tables(spark, root)
    return monetization.install_cohort_ltv(
        prepare.prepare_purchases(t.iaps), t.users, prepare.prepare_sessions(t.sessions)
    )


def purchase_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Days between repeat buyers' consecutive purchase days, per product family."""
    return monetization.purchase_intervals(prepare.prepare_purchases(_tables(spark, root).iaps))


def first_purchase_product(spark: SparkSession, root: str) -> DataFrame:
    """Paying devices per product family of their first purchase."""
    return monetization.first_purchase_product(prepare.prepare_purchases(_tables(spark, root).iaps))


def purchases_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per day of the week."""
    return monetization.purchases_by_weekday(prepare.prepare_purchases(_tables(spark, root).iaps))


def purchases_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per hour of the day."""
    return monetization.purchases_by_hour(prepare.prepare_purchases(_tables(spark, root).iaps))


def top_k_outliers(spark: SparkSession, root: str) -> DataFrame:
    """The six smallest purchase revenues above 3000, ascending."""
    return monetization.top_k_outliers(_tables(spark, root).iaps)


def days_to_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Converted devices by days from first session to first purchase."""
    return features.days_to_first_purchase(features.converted_user_features(_features(spark, root)))


# Features -----------------------------------------------------------------------

def user_session_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per device: sessions, first and last session date and the span between them."""
    return features.session_rollup(_typed_sessions(spark, root))


def potential_user_features(spark: SparkSession, root: str) -> DataFrame:
    """Potential feature table, written and read back."""
    table = features.potential_user_features(_features(spark, root))
    return _write_parquet(spark, table, "potential_user_features", "potential")


def converted_user_features(spark: SparkSession, root: str) -> DataFrame:
    """Converted feature table, written and read back."""
    table = features.converted_user_features(_features(spark, root))
    return _write_parquet(spark, table, "converted_user_features", "converted")


def potential_features_excluding_totals(spark: SparkSession, root: str) -> DataFrame:
    """Potential feature table without the devices whose currency total is a known bad total."""
    potential = features.potential_user_features(_features(spark, root))
    return features.exclude_totals(potential, features.KNOWN_BAD_TOTALS)


def spent_before_pay(spark: SparkSession, root: str) -> DataFrame:
    """Per converted device: whether its first currency event came on or before its first purchase."""
    return features.spent_before_pay(features.converted_user_features(_features(spark, root)))


def activation_lag(spark: SparkSession, root: str) -> DataFrame:
    """Devices per status by days from install to first session."""
    return features.activation_lag(_features(spark, root))


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of session count and currency total per segment feature table."""
    feats = _write_parquet(spark, distributions.segment_features(_features(spark, root)), "feature_summary", "features")
    return distributions.feature_summary(feats)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics with 1.5 IQR whiskers and outlier counts per segment."""
    feats = _write_parquet(spark, distributions.segment_features(_features(spark, root)), "box_stats", "features")
    return distributions.box_stats(feats)


def approx_feature_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of session count and currency total per segment."""
    return distributions.approx_feature_quartiles(_features(spark, root))


def sessions_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per device in each segment as 30 equal-width bins."""
    return distributions.sessions_histogram(_features(spark, root))


def segment_engagement_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each segment's devices by currency-event count, session span and spend span."""
    return distributions.segment_engagement_shares(_features(spark, root))


# Currency content ---------------------------------------------------------------

def segment_spend_events(spark: SparkSession, root: str) -> DataFrame:
    """Currency events of Potential and Converted devices, labelled by status."""
    return content.segment_spend_events(*_spend_and_segments(spark, root, "segment_spend_events"))


def spend_events_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Currency events per date for each segment."""
    return content.spend_events_by_date(*_spend_and_segments(spark, root, "spend_events_by_date"))


def spend_content_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each segment's currency events by story, chapter, spend type and story-chapter."""
    return content.spend_content_shares(*_spend_and_segments(spark, root, "spend_content_shares"))


def chapter_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per story, devices that reached each chapter."""
    return content.chapter_funnel(_tables(spark, root).spendevents)


def chapter_dropoff_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Per status, story and chapter: devices reaching it, going on, and the drop-off share."""
    t = _tables(spark, root)
    seg = segments.segment_users(t.users, t.iaps, t.spendevents)
    return content.chapter_dropoff_by_status(t.spendevents, seg)


def gem_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per device: gems earned, gems spent and net movement."""
    return content.gem_balance(_tables(spark, root).spendevents)


def story_paths_before_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Orders in which buyers went through stories before they first bought."""
    t = _tables(spark, root)
    folder = run_folder(spark, "story_paths_before_purchase")
    for name, table in zip(("buyers", "minutes"), paths.stories_before_purchase(prepare.prepare_purchases(t.iaps), t.spendevents)):
        table.write.parquet(f"{folder}/{name}")
    return paths.story_paths(spark.read.parquet(f"{folder}/buyers"), spark.read.parquet(f"{folder}/minutes"))


# Devices day by day -----------------------------------------------------------------

def device_day_facts(spark: SparkSession, root: str) -> DataFrame:
    """What each device did on each day, with its status at the time, written and read back."""
    t = _tables(spark, root)
    return _write_parquet(spark, device_days.device_day_facts(t.users, t.sessions, t.iaps, t.spendevents), "device_day_facts", "facts")


def weekly_nonpayer_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every device that hasn't bought yet, week by week, and whether it then buys; written and read back."""
    snapshots = device_days.nonpayer_snapshots(device_day_facts(spark, root), _tables(spark, root).users)
    return _write_parquet(spark, snapshots, "weekly_nonpayer_snapshots", "snapshots")


# Timing of sales and campaigns ------------------------------------------------------

def conversion_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of devices that have bought by each day after install."""
    t = _tables(spark, root)
    return timing.conversion_curve(t.users, prepare.prepare_sessions(t.sessions), prepare.prepare_purchases(t.iaps))


def first_purchase_chapter(spark: SparkSession, root: str) -> DataFrame:
    """Story and chapter that devices had reached when they first bought."""
    t = _tables(spark, root)
    return timing.first_purchase_chapter(prepare.prepare_purchases(t.iaps), t.spendevents)


def payer_revenue_tenths(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each tenth of the payers, biggest spenders first."""
    return timing.payer_revenue_tenths(_tables(spark, root).iaps)


def reactivated_users(spark: SparkSession, root: str) -> DataFrame:
    """Devices back after 14 or more days away, per week and status."""
    return timing.reactivated_users(prepare.prepare_sessions(_tables(spark, root).sessions), _segmented(spark, root))


def first_week_engagement_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Play in the first week after install, per eventual conversion status."""
    t = _tables(spark, root)
    return timing.first_week_engagement_by_status(prepare.prepare_sessions(t.sessions), t.spendevents, _segmented(spark, root))


def device_attribute_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of all devices by raw language, country, hardware and OS version."""
    return segments.device_attribute_shares(_tables(spark, root).users)


def spend_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the currency events per device, per segment."""
    return distributions.spend_count_summary(_features(spark, root))


# Live tables ----------------------------------------------------------------------
# Each run streams the delivery's log to the end (available-now trigger) into
# a fresh run folder and returns the maintained table.

def _live_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    folder = run_folder(spark, job)
    return f"{folder}/tables", f"{folder}/checkpoint"


def stream_sessions_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed session table kept by the streaming ingest."""
    out, ckpt = _live_folders(spark, "stream_sessions_ingest")
    streaming.live_sessions_ingest(spark, table_path(root, "sessions"), out, ckpt).awaitTermination()
    return live_tables.read_live_sessions(spark, out, "sessions")


def stream_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """DAU table kept current by the session stream."""
    out, ckpt = _live_folders(spark, "stream_daily_active_users")
    streaming.live_daily_active_users(spark, table_path(root, "sessions"), out, ckpt).awaitTermination()
    return live_tables.read_live_daily_active_users(spark, out)


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue table kept current by the purchase stream."""
    out, ckpt = _live_folders(spark, "stream_daily_revenue")
    streaming.live_daily_revenue(spark, table_path(root, "iaps"), out, ckpt).awaitTermination()
    return live_tables.read_live_daily_revenue(spark, out)


def stream_user_rollup_merge(spark: SparkSession, root: str) -> DataFrame:
    """Per-device rollup merged batch by batch from the session stream."""
    out, ckpt = _live_folders(spark, "stream_user_rollup_merge")
    streaming.live_user_rollup(spark, table_path(root, "sessions"), out, ckpt).awaitTermination()
    return live_tables.read_live_user_rollup(spark, out)


def stream_lapsed_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices that lapsed, reported and corrected by the session stream."""
    out, ckpt = _live_folders(spark, "stream_lapsed_devices")
    streaming.live_lapsed_devices(spark, table_path(root, "sessions"), out, ckpt).awaitTermination()
    return live_tables.read_live_lapsed_devices(spark, out)


def stream_segment_status(spark: SparkSession, root: str) -> DataFrame:
    """Conversion status kept current by the purchase and currency streams."""
    out, ckpt = _live_folders(spark, "stream_segment_status")
    users = _tables(spark, root).users
    streaming.live_segment_status(
        spark, users, table_path(root, "iaps"), table_path(root, "spendevents"), out, ckpt
    ).awaitTermination()
    return live_tables.read_live_segment_status(spark, out)


# Models -------------------------------------------------------------------------

def _delivery_state(spark: SparkSession, root: str) -> str:
    """A name for the delivery's files as they are now, by place, size and time of change; their contents aren't read."""
    kinds = spark.conf.get(INPUT_FORMAT, "parquet")
    files = spark.read.format("binaryFile").load([table_path(root, name, kinds) for name in RAW_SCHEMAS])
    return str(files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))).first()[0])


def _saved_models(spark: SparkSession) -> str:
    """The list of propensity models: delivery, folder and time."""
    return f"{checkpoint_root(spark)}/playlytics/models/conversion_propensity"


def _saved_propensity_model(spark: SparkSession, root: str) -> str | None:
    """The run folder of the latest propensity model for the delivery, if there is one."""
    try:
        saved = spark.read.parquet(_saved_models(spark))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return saved.where(F.col("delivery") == _delivery_state(spark, root)).agg(F.max_by("folder", "saved_at")).first()[0]


def conversion_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Purchase propensity of not-yet-paying devices from their first week.

    Trains on the devices that are not held out, saves the fitted pipeline
    and the held-out area under the ROC curve under the run folder, and
    returns the held-out devices with label and score."""
    t = _tables(spark, root)
    folder = run_folder(spark, "conversion_propensity")
    models.first_week_features(t.users, t.sessions, t.iaps, t.spendevents).write.parquet(f"{folder}/first_week")
    table = spark.read.parquet(f"{folder}/first_week")
    models.fit_propensity(table).write().save(f"{folder}/model")
    model = PipelineModel.load(f"{folder}/model")
    saved = spark.createDataFrame([(_delivery_state(spark, root), folder)], "delivery string, folder string")
    saved.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(_saved_models(spark))
    scored = models.score_held_out(model, table)
    scored.write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    auc = models.area_under_roc(scored)
    spark.createDataFrame([(float(auc),)], "held_out_auc double").write.parquet(f"{folder}/metrics")
    _log.info("conversion_propensity held-out AUC %.4f (model at %s/model)", auc, folder)
    return scored


def score_nonpaying_devices(spark: SparkSession, root: str) -> DataFrame:
    """How likely each device without a purchase is to buy on its own, to keep sales for the others.

    Scores with the model that :func:`conversion_propensity` saved for the delivery, and
    runs that job first if there is none.  A device without an install date has no first week, and a null score."""
    folder = _saved_propensity_model(spark, root)
    if folder is None:
        conversion_propensity(spark, root)
        folder = _saved_propensity_model(spark, root)
    t = _tables(spark, root)
    return models.score_non_payers(PipelineModel.load(f"{folder}/model"), spark.read.parquet(f"{folder}/first_week"), t.users, t.iaps)


def sale_audience(spark: SparkSession, root: str) -> DataFrame:
    """Which of the devices without a purchase get a sale (``offer``), which are
    left alone for comparison (``control``), and which are likely to buy anyway (``own``).

    The devices that get the sale and the control group are also written as lists of their own."""
    order = [F.col("score").desc_nulls_last(), F.col("udid")]
    ranked = _write_parquet(spark, dealt_in_order(score_nonpaying_devices(spark, root), *order), "sale_audience", "ranked")
    folder = run_folder(spark, "sale_audience")
    models.sale_groups(numbered(ranked, *order)).write.parquet(f"{folder}/audience")
    audience = spark.read.parquet(f"{folder}/audience")
    for group in ("offer", "control"):
        audience.where(F.col("sale_group") == group).select("udid").write.parquet(f"{folder}/{group}")
    return audience


def payer_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Revenue to expect from each payer in the log's last three weeks, from what
    came before, with what it did bring.

    Also written are the errors of the forecast and of expecting the same as before, how well it
    tells buyers from others, and a forecast for the three weeks after the log."""
    folder = run_folder(spark, "payer_revenue_forecast")
    typed = prepare.prepare_purchases(_tables(spark, root).iaps)
    held_out = forecast.LAST_DAY - dt.timedelta(days=forecast.FORECAST_DAYS)
    for name, until in (("tested", held_out), ("next", forecast.LAST_DAY)):
        forecast.payer_history(typed, until).write.parquet(f"{folder}/{name}_history")
        forecast.forecast_revenue(spark.read.parquet(f"{folder}/{name}_history")).write.parquet(f"{folder}/{name}_forecast")
    compared = forecast.compared_with_revenue(spark.read.parquet(f"{folder}/tested_forecast"), typed, held_out)
    compared.write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    error = lambda c: F.avg(F.pow(F.col(c) - F.col("actual_revenue"), 2)).alias(f"{c}_squared_error")
    labelled = compared.select(F.col("forecast").alias("score"), (F.col("actual_revenue") > 0).alias("label"))
    quality = compared.agg(error("forecast"), error("previous_revenue")).withColumn("area_under_roc", F.lit(models.area_under_roc(labelled)))
    quality.write.parquet(f"{folder}/quality")
    _log.info("payer_revenue_forecast: %s (in %s/quality)", spark.read.parquet(f"{folder}/quality").first(), folder)
    return compared


def first_purchase_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a new device buys within 30 days, by its play in the first three."""
    t = _tables(spark, root)
    early = forecast.early_play(t.users, t.sessions, t.iaps, t.spendevents)
    return forecast.first_purchase_outlook(_write_parquet(spark, early, "first_purchase_outlook", "early_play"))


def lockstep_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices that play at the same hours as others, such as emulator farms."""
    written = lambda df: _write_parquet(spark, df, "lockstep_devices", "table")
    hours = written(lockstep.active_hours(prepare.prepare_sessions(_tables(spark, root).sessions)))
    weights = written(lockstep.weighted_hours(hours))
    found = written(lockstep.profiles(hours, weights))
    return lockstep.farms(found, lockstep.linked_profiles(found, weights, written), hours, written)


# Real differences and chance ------------------------------------------------------

def kpi_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Conversion rate, ARPPU and ARPU with their 95% ranges."""
    t = _tables(spark, root)
    return chance.kpi_ranges(t.users, t.sessions, t.iaps)


def unusual_conversion_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of devices by up to four attributes, and whether they convert unusually often or seldom."""
    return chance.unusual_conversion_groups(_write_parquet(spark, _segmented(spark, root), "unusual_conversion_groups", "segmented"))


def unusual_days(spark: SparkSession, root: str) -> DataFrame:
    """DAU and revenue per date with what to expect, and the days far from it."""
    t = _tables(spark, root)
    return anomalies.unusual_days(prepare.prepare_sessions(t.sessions), prepare.prepare_purchases(t.iaps))


def player_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Behavioural clusters of Potential and Converted devices (k-means over
    standardized log features); saves the model and returns the assignment."""
    folder = run_folder(spark, "player_clusters")
    inputs = models.cluster_inputs(_features(spark, root))
    inputs.write.parquet(f"{folder}/inputs")
    inputs = spark.read.parquet(f"{folder}/inputs")
    model = models.cluster_estimator().fit(inputs)
    model.write().overwrite().save(f"{folder}/model")
    assigned = models.assign_clusters(model, inputs)
    assigned.write.parquet(f"{folder}/clusters")
    return spark.read.parquet(f"{folder}/clusters")


# Exports --------------------------------------------------------------------------

EXPORTED_FEATURE_COLUMNS = [
    "udid", "status", "install_date", "country", "sessions_n", "total_amount", "spend_count",
    "sessions_day", "spend_day", "active_day", "total_rev", "iaps_count", "pay_day",
]


def export_segment_features_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the Potential and Converted feature tables as headed CSV folders
    (``potential/`` and ``converted/``) and return both read back."""
    folder = run_folder(spark, "export_segment_features_csv")
    # The features are computed once and written; both exports read that table.
    features_table = _write_parquet(spark, _features(spark, root), "export_segment_features_csv", "features")
    potential = features.potential_user_features(features_table)
    converted = features.converted_user_features(features_table)
    write_csv(potential, f"{folder}/potential")
    write_csv(converted, f"{folder}/converted")
    back = read_csv(spark, f"{folder}/potential", potential.schema).unionByName(
        read_csv(spark, f"{folder}/converted", converted.schema), allowMissingColumns=True
    )
    return back.select(*EXPORTED_FEATURE_COLUMNS)


def export_segment_spend_events(spark: SparkSession, root: str) -> DataFrame:
    """Write the segment currency events as one headed CSV folder per status
    (``status=Potential/``, ``status=Converted/``) in one pass, and return
    them read back."""
    folder = run_folder(spark, "export_segment_spend_events")
    events = content.segment_spend_events(*_spend_and_segments(spark, root, "export_segment_spend_events"))
    write_csv(events, f"{folder}/spend_events", partition_by=["status"])
    back = read_csv(spark, f"{folder}/spend_events", events.schema)
    return back.select(*content.SEGMENT_EVENT_COLUMNS)


# Whole nightly run ----------------------------------------------------------------

def nightly_report_build(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables to typed tables, quarantine, segments, feature tables and
    metric tables, all written under one run folder.

    Later steps read the tables written by earlier ones, so each step starts
    from stored data rather than recomputing its inputs.  Tables that no other one
    needs are written a few at a time, so that the last tasks of one leave no cores
    idle.  Returns the manifest: one row per written table with its path and row count.
    """
    t = _tables(spark, root)
    folder = run_folder(spark, "nightly_report_build")
    written: list[tuple[str, str]] = []
    started: list[Future] = []

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{folder}/{name}"
        df.write.parquet(path)
        written.append((name, path))
        return spark.read.parquet(path)

    def start(name: str, df: DataFrame) -> None:
        path = f"{folder}/{name}"
        written.append((name, path))
        started.append(writers.submit(df.write.parquet, path))

    devices = save("typed_users", prepare.prepare_users(t.users))
    sessions = save("typed_sessions", prepare.prepare_sessions(t.sessions))
    iaps = save("typed_purchases", prepare.prepare_purchases(t.iaps))
    spend = save("typed_spend_events", prepare.prepare_spend_events(t.spendevents))
    save("quarantine", prepare.quarantine_rows({"sessions": t.sessions, "iaps": t.iaps, "spendevents": t.spendevents}))
    save("validation", quality.validate_game_tables(t.as_dict()))
    feats = save("user_features", features.typed_user_features(devices, sessions, iaps, spend))
    segmented = save("segment_users", feats.select(*features.DEVICE_COLUMNS))
    save("potential_user_features", features.potential_user_features(feats))
    converted = save("converted_user_features", features.converted_user_features(feats))
    save("segment_spend_events", content.segment_spend_events(spend, segmented))

    # All that activity metrics need: the log repeats a device's day for each of its sessions.
    active_days = _write_parquet(spark, engagement.active_sessions(sessions).distinct(), "nightly_report_build", "active_days")
    with ThreadPoolExecutor(TABLES_AT_ONCE) as writers:
        start("conversion_rate", segments.conversion_rate(segmented))
        start("conversion_by_device_family", segments.conversion_by_device_family(segmented))
        start("installs_by_date", segments.installs_by_date(segmented))
        start("segment_attribute_shares", segments.segment_attribute_shares(segmented))
        start("device_attribute_shares", segments.device_attribute_shares(t.users))
        start("daily_active_users", engagement.daily_active_users(active_days))
        start("weekly_active_users", engagement.weekly_active_users(active_days))
        start("monthly_active_users", engagement.monthly_active_users(active_days))
        start("stickiness", engagement.stickiness(active_days))
        start("trailing_active_users", engagement.trailing_active_users(active_days))
        start("session_hour_profile", engagement.session_hour_profile(sessions))
        start("dau_by_country", engagement.dau_by_country(active_days, t.users))
        start("cohort_counts", retention.cohort_counts(active_days))
        start("retention_matrix", retention.retention_matrix(save("cohort_retention", retention.cohort_retention(active_days))))
        start("cohort_retention_by_status", retention.cohort_retention_by_status(active_days, segmented))
        start("cohort_revenue", retention.cohort_revenue(active_days, iaps))
        start("day_n_retention", retention.day_n_retention(active_days, t.users))
        start("session_gaps", retention.session_gaps(active_days, segmented))
        start("install_cohort_ltv", monetization.install_cohort_ltv(iaps, t.users, active_days))
        start("purchase_intervals", monetization.purchase_intervals(iaps))
        start("paying_user_rate", monetization.paying_user_rate(iaps, active_days))
        start("daily_revenue", monetization.daily_revenue(iaps))
        start("arppu", monetization.arppu(iaps))
        start("arpu", monetization.arpu(iaps, sessions))
        start("revenue_by_product_family", monetization.revenue_by_product_family(iaps))
        start("revenue_by_country", monetization.revenue_by_country(iaps, t.users))
        start("first_purchase_product", monetization.first_purchase_product(iaps))
        start("purchases_by_weekday", monetization.purchases_by_weekday(iaps))
        start("purchases_by_hour", monetization.purchases_by_hour(iaps))
        start("top_k_outliers", monetization.top_k_outliers(iaps))
        start("days_to_first_purchase", features.days_to_first_purchase(converted))
        start("spent_before_pay", features.spent_before_pay(converted))
        start("activation_lag", features.activation_lag(feats))
        start("feature_summary", distributions.feature_summary(feats))
        start("spend_count_summary", distributions.spend_count_summary(feats))
        start("box_stats", distributions.box_stats(feats))
        start("sessions_histogram", distributions.sessions_histogram(feats))
        start("segment_engagement_shares", distributions.segment_engagement_shares(feats))
        start("spend_content_shares", content.spend_content_shares(spend, segmented))
        start("spend_events_by_date", content.spend_events_by_date(spend, segmented))
        start("chapter_funnel", content.chapter_funnel(t.spendevents))
        start("gem_balance", content.gem_balance(spend))
        start("first_purchase_chapter", timing.first_purchase_chapter(iaps, t.spendevents))
        start("conversion_curve", timing.conversion_curve(t.users, sessions, iaps))
        start("payer_revenue_tenths", timing.payer_revenue_tenths(iaps))
        start("reactivated_users", timing.reactivated_users(active_days, segmented))
        start("first_week_engagement_by_status", timing.first_week_engagement_by_status(sessions, t.spendevents, segmented))
        start("chapter_dropoff_by_status", content.chapter_dropoff_by_status(t.spendevents, segmented))
        for table in started:
            table.result()

    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows"
        )
        for name, path in written
    ]
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return manifest
