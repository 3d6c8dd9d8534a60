"""Jobs whose result is bounded rather than fixed: estimates within their
stated error, the retention matrix, the learned models and the nightly run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from playlytics import jobs
from playlytics.plans import models
from playlytics.plans.reference_sql import PREPARED_USERS, date_sql
from playlytics.sources import MissingColumnsError
from tests.conftest import data_root, duck


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def _by_key(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize(
    "approx,exact,key,est,val",
    [
        (jobs.approx_daily_active_users, jobs.daily_active_users, "date", "dau_estimate", "dau"),
        (jobs.approx_monthly_active_users, jobs.monthly_active_users, "month", "mau_estimate", "mau"),
        (jobs.approx_payers_by_country, jobs.revenue_by_country, "country", "payers_estimate", "payers"),
    ],
)
def test_estimates_within_five_percent(spark, mid_dir, approx, exact, key, est, val):
    got = _by_key(approx(spark, mid_dir), key, est)
    want = _by_key(exact(spark, mid_dir), key, val)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_approx_payers_keep_exact_revenue(spark, mid_dir):
    got = _by_key(jobs.approx_payers_by_country(spark, mid_dir), "country", "revenue")
    assert got == _by_key(jobs.revenue_by_country(spark, mid_dir), "country", "revenue")


def test_approx_quartiles_are_values_near_the_rank(spark, mid_dir):
    feats = jobs._features(spark, mid_dir)
    approx = jobs.approx_feature_quartiles(spark, mid_dir).collect()
    assert {(r.status, r.column_name) for r in approx} == {
        (s, c) for s in ("Potential", "Converted") for c in ("sessions_n", "total_amount")
    }
    for r in approx:
        values = sorted(
            x[0] for x in feats.filter(F.col("status") == r.status).select(r.column_name).collect() if x[0] is not None
        )
        n = len(values)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in values
            lo = values.index(q) + 1
            hi = n - values[::-1].index(q)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.status, r.column_name, p, q)


def test_retention_matrix_holds_the_long_form(spark, small_dir):
    long = jobs.cohort_retention(spark, small_dir).collect()
    wide = jobs.retention_matrix(spark, small_dir)
    cells = {}
    key = wide.columns[0]
    for row in wide.collect():
        for c in wide.columns[1:]:
            if row[c] is not None:
                cells[(row[key], c)] = row[c]
    assert cells == {(r.cohort_period, r.cohort): pytest.approx(r.retention) for r in long}


def test_conversion_propensity_holds_out_a_fixed_fifth(spark, small_dir):
    scored = jobs.conversion_propensity(spark, small_dir)
    rows = scored.collect()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    names, expected = duck(
        small_dir,
        f"""WITH {PREPARED_USERS},
        d AS (SELECT DISTINCT udid, install_date FROM pu WHERE install_date IS NOT NULL),
        p AS (SELECT udid, {date_sql('date')} AS pd FROM iaps)
        SELECT d.udid,
               EXISTS (SELECT 1 FROM p WHERE p.udid = d.udid AND p.pd > d.install_date + 6) AS label
        FROM d WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.udid = d.udid
                                 AND p.pd BETWEEN d.install_date AND d.install_date + 6)""",
    )
    eligible = spark.createDataFrame(expected, "udid string, label boolean")
    held = {r.udid: r.label for r in eligible.filter(models.is_held_out()).collect()}
    assert {r.udid: r.label for r in rows} == held
    assert 0.1 < len(held) / len(expected) < 0.3


def test_conversion_propensity_ranks_buyers_first(spark):
    scored = jobs.conversion_propensity(spark, os.path.join(data_root(), "sf0.1"))
    assert models.area_under_roc(scored) >= 0.65


def test_player_clusters_place_every_segment_device_once(spark, small_dir):
    assigned = jobs.player_clusters(spark, small_dir)
    feats = jobs._features(spark, small_dir).filter(F.col("status").isin("Potential", "Converted"))
    assert assigned.count() == feats.count() == assigned.select("udid").distinct().count()
    clusters = {r.cluster for r in assigned.select("cluster").distinct().collect()}
    assert clusters <= set(range(5)) and len(clusters) > 1


def test_nightly_build_writes_every_table(spark, small_dir):
    manifest = {r.table_name: r for r in jobs.nightly_report_build(spark, small_dir).collect()}
    for name in ("typed_sessions", "segment_users", "potential_user_features", "daily_active_users",
                 "cohort_retention", "paying_user_rate", "spend_content_shares"):
        assert manifest[name].rows > 0
    for name in ("day_n_retention", "session_gaps", "install_cohort_ltv"):
        assert manifest[name].rows > 0
    dau = spark.read.parquet(manifest["daily_active_users"].path)
    assert sorted(map(tuple, dau.collect())) == sorted(map(tuple, jobs.daily_active_users(spark, small_dir).collect()))
    typed = spark.read.parquet(manifest["typed_sessions"].path)
    assert typed.count() == jobs._tables(spark, small_dir).sessions.count()


def test_validation_fails_when_a_required_column_is_absent(spark, small_dir, tmp_path):
    for name in ("users", "sessions", "iaps", "spendevents"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "iaps":
            df = df.drop("rev")
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(MissingColumnsError):
        jobs.validate_game_tables(spark, str(tmp_path))
