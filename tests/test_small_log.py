"""Headline metrics on a small made-up log, against values worked out by hand,
and deliveries that differ from the usual ones: other columns, no rows, CSV."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlytics import jobs
from playlytics.sources import write_csv
from playlytics.sources.tables import read_table
from tests.conftest import duck, rows_of_spark

USERS = "udid string, install_date string, lang string, country string, hw_ver string, os_ver string"
SESSIONS = "udid string, ts string, date string, session_num bigint, last_session_termination_type string"
IAPS = "udid string, ts string, date string, prod_name string, prod_type string, rev bigint"
SPEND = "udid string, ts string, date string, story string, chapter bigint, spendtype string, amount bigint"


def _event(udid, date, *rest):
    return (udid, f"{date} 10:00", date, *rest)


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """A buys, B only moves gems, C does neither; D is no known device."""
    root = str(tmp_path_factory.mktemp("log"))
    device = ("en", "US", "iPhone7,2", "9.2")
    tables = {
        "users": ([("A", "3/1/16", *device), ("A", "3/1/16", *device), ("B", "3/2/16", *device), ("C", "NA", *device)], USERS),
        "sessions": (
            [_event(u, d, 1, None) for u, d in [
                ("A", "3/1/16"), ("A", "3/1/16"), ("A", "5/3/16"), ("B", "3/9/16"), ("B", "4/1/16"), ("C", "4/2/16"),
                (None, "3/1/16"), ("C", "13/40/16"),
            ]], SESSIONS),
        "iaps": (
            [_event(u, d, "iap_1_gems_1", "gems", rev) for u, d, rev in [
                ("A", "3/5/16", 100), ("A", "5/4/16", 300), ("D", "5/5/16", 50), (None, "6/1/16", 70),
            ]], IAPS),
        "spendevents": ([_event(u, "3/3/16", "s_1", 1, "earnGems", -5) for u in ("A", "B", "B", "D")], SPEND),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_segments(spark, log):
    assert _rows(jobs.segment_users(spark, log), "udid", "status") == [("A", "Converted"), ("B", "Potential"), ("C", "No Converted")]


def test_cohort_retention(spark, log):
    found = _rows(jobs.cohort_retention(spark, log), "cohort", "active_period", "cohort_period", "month_offset", "users", "retention")
    assert found == [
        ("2016-03", "2016-03", 1, 0, 2, 1.0), ("2016-03", "2016-04", 2, 1, 1, 0.5),
        ("2016-03", "2016-05", 3, 2, 1, 0.5), ("2016-04", "2016-04", 1, 0, 1, 1.0),
    ]


def test_paying_user_rate(spark, log):
    found = {r["month"]: (r["payers"], r["mau"], r["pur"]) for r in jobs.paying_user_rate(spark, log).collect()}
    # May has a payer without a session, April no purchase, and June only one without a device.
    assert found == {"2016-03": (1, 2, 0.5), "2016-04": (0, 2, 0.0), "2016-05": (2, 1, 2.0), "2016-06": (0, None, None)}


def test_cohort_revenue(spark, log):
    found = _rows(jobs.cohort_revenue(spark, log), "cohort", "month", "payers", "revenue", "cumulative_revenue", "revenue_per_user")
    assert found == [("2016-03", "2016-03", 1, 100, 100, 50.0), ("2016-03", "2016-05", 1, 300, 400, 200.0)]


def test_unparsable_times_are_reported(spark, log, caplog):
    with caplog.at_level("INFO", "playlytics"):
        assert jobs.prepare_sessions(spark, log).count() == 8
    assert "1 unparsable ts, 1 unparsable date" in caplog.text


def test_profiles_show_the_delivery_as_it_is(spark, log, tmp_path):
    for name in ("users", "sessions", "iaps", "spendevents"):
        df = spark.read.parquet(f"{log}/{name}.parquet")
        if name == "iaps":
            df = df.select("rev", *[c for c in df.columns if c not in ("rev", "prod_type")], F.lit("EUR").alias("currency.code")).limit(0)
            df = df.withColumn("rev", F.col("rev").cast("int"))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    root = str(tmp_path)
    iaps = jobs.profile_schema(spark, root).where("table_name = 'iaps'")
    assert _rows(iaps, "position", "column_name", "data_type") == [
        (1, "rev", "int"), (2, "udid", "string"), (3, "ts", "string"), (4, "date", "string"), (5, "prod_name", "string"), (6, "currency.code", "string"),
    ]
    assert jobs.profile_missing(spark, root).where("table_name = 'iaps'").count() == 6
    empty = jobs.profile_numeric(spark, root).where("column_name = 'rev'").first()
    assert tuple(empty) == ("iaps", "rev", *[None] * 6, 0)


def test_csv_deliveries_give_the_same_results(spark, small_dir, tmp_path):
    for name in ("users", "sessions", "iaps", "spendevents"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        write_csv(df.fillna("NA"), f"{tmp_path}/{name}.csv")
    for job in (jobs.daily_active_users, jobs.prepare_users):
        expected = rows_of_spark(job(spark, small_dir))
        spark.conf.set(jobs.INPUT_FORMAT, "csv")
        try:
            found = rows_of_spark(job(spark, str(tmp_path)))
        finally:
            spark.conf.unset(jobs.INPUT_FORMAT)
        assert found == expected


def test_every_device_that_has_not_paid_gets_a_score(spark, small_dir):
    scores = jobs.score_nonpaying_devices(spark, small_dir)
    _, expected = duck(small_dir, "SELECT DISTINCT udid FROM users WHERE udid IS NOT NULL AND udid NOT IN (SELECT udid FROM iaps WHERE udid IS NOT NULL)")
    rows = scores.collect()
    assert sorted(r["udid"] for r in rows) == sorted(u for (u,) in expected)
    assert all(r["score"] is None or 0 <= r["score"] <= 1 for r in rows)
    known = {r["udid"]: r["score"] for r in rows}
    both = [r for r in jobs.conversion_propensity(spark, small_dir).collect() if r["udid"] in known]
    assert both and all(known[r["udid"]] == pytest.approx(r["score"], abs=1e-9) for r in both)


def test_blank_csv_cells_are_empty_text(spark, tmp_path):
    (tmp_path / "users.csv").write_text('udid,install_date,lang,country,hw_ver,os_ver\nd1,3/1/16,,US,"","NA"\nNA,NA,en,"a\nb",x,NA\n')
    rows = read_table(spark, f"{tmp_path}/users.csv", "users", "csv").collect()
    assert sorted(map(tuple, rows), key=repr) == [("d1", "3/1/16", "", "US", "", None), (None, None, "en", "a\nb", "x", None)]
