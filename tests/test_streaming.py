"""Live tables: equal to the batch result after the stream ends, also when the
stream is stopped and restarted from its checkpoint, and when Spark replays a
micro-batch whose commit was lost."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from playlytics import streaming
from playlytics.plans import engagement, features, monetization, prepare, segments
from playlytics.sources import read_game_tables
from playlytics.streaming import live_tables
from tests.conftest import assert_same_rows


def _stage_halves(spark, raw, folder):
    """Write the rows of ``raw`` into ``folder`` as two halves of two files each;
    returns a function that appends the second half."""
    half = F.pmod(F.xxhash64(*raw.columns), F.lit(2))
    raw.filter(half == 0).repartition(2).write.parquet(folder)

    def add_rest():
        raw.filter(half == 1).repartition(2).write.mode("append").parquet(folder)

    return add_rest


def _drop_last_commit(checkpoint):
    """Forget the last committed batch, as if the query died after its sink
    wrote and before the commit was recorded; Spark then replays it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run(query):
    query.awaitTermination()


LIVE = {
    "dau": (live_tables.live_daily_active_users, live_tables.read_live_daily_active_users, "sessions",
            engagement.DAILY_ACTIVE_USERS_SQL),
    "revenue": (live_tables.live_daily_revenue, live_tables.read_live_daily_revenue, "iaps",
                monetization.DAILY_REVENUE_SQL),
    "rollup": (live_tables.live_user_rollup, live_tables.read_live_user_rollup, "sessions",
               features.USER_SESSION_ROLLUP_SQL),
    "lapses": (live_tables.live_lapsed_devices, live_tables.read_live_lapsed_devices, "sessions",
               live_tables.LAPSED_DEVICES_SQL),
}


@pytest.mark.parametrize("name", sorted(LIVE))
def test_live_table_survives_restart_and_replay(spark, odd_dir, tmp_path, name):
    start, read, table, sql = LIVE[name]
    raw = getattr(read_game_tables(spark, odd_dir), table)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    add_rest = _stage_halves(spark, raw, src)

    _run(start(spark, src, out, ckpt, max_files_per_trigger=1))
    add_rest()
    _run(start(spark, src, out, ckpt, max_files_per_trigger=1))
    _drop_last_commit(ckpt)
    _run(start(spark, src, out, ckpt, max_files_per_trigger=1))

    # One stored row per key, however many batches there were.
    assert_same_rows(read(spark, out), odd_dir, sql)


def test_sessions_ingest_neither_loses_nor_repeats_rows(spark, odd_dir, tmp_path):
    raw = read_game_tables(spark, odd_dir).sessions
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    add_rest = _stage_halves(spark, raw, src)

    _run(streaming.live_sessions_ingest(spark, src, out, ckpt, max_files_per_trigger=1))
    add_rest()
    _run(streaming.live_sessions_ingest(spark, src, out, ckpt, max_files_per_trigger=1))
    _drop_last_commit(ckpt)
    _run(streaming.live_sessions_ingest(spark, src, out, ckpt, max_files_per_trigger=1))

    assert_same_rows(live_tables.read_live_sessions(spark, out, "sessions"), odd_dir, prepare.USABLE_SESSIONS_SQL)
    quarantined = live_tables.read_live_sessions(spark, out, "quarantine")
    expected = f"SELECT * FROM ({prepare.QUARANTINE_BAD_ROWS_SQL}) WHERE table_name = 'sessions'"
    assert_same_rows(quarantined, odd_dir, expected)


def test_segment_status_is_order_free(spark, odd_dir, tmp_path):
    t = read_game_tables(spark, odd_dir)
    iaps_src, spend_src = str(tmp_path / "iaps"), str(tmp_path / "spend")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    add_iaps = _stage_halves(spark, t.iaps, iaps_src)
    add_spend = _stage_halves(spark, t.spendevents, spend_src)

    _run(streaming.live_segment_status(spark, t.users, iaps_src, spend_src, out, ckpt, max_files_per_trigger=1))
    # Currency events arrive before the remaining purchases.
    add_spend()
    _run(streaming.live_segment_status(spark, t.users, iaps_src, spend_src, out, ckpt, max_files_per_trigger=1))
    add_iaps()
    _drop_last_commit(ckpt)
    _run(streaming.live_segment_status(spark, t.users, iaps_src, spend_src, out, ckpt, max_files_per_trigger=1))

    assert_same_rows(live_tables.read_live_segment_status(spark, out), odd_dir, segments.SEGMENT_STATUS_SQL)


def _sessions(spark, folder, rows):
    kind = "udid string, ts string, date string, session_num long, last_session_termination_type string"
    spark.createDataFrame([(u, f"{d} 9:00", d, 1, None) for u, d in rows], kind).coalesce(1).write.mode("append").parquet(folder)


def test_a_lapse_is_reported_at_once_and_taken_back(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    reports = lambda: {
        (r["udid"], str(r["last_active"]), r["returned_on"] and str(r["returned_on"]), r["withdrawn"], r["batch_id"])
        for r in live_tables.read_table(spark, f"{out}/reports", live_tables.LAPSE_REPORTS).collect()
    }
    _sessions(spark, src, [("a", "3/1/16"), ("b", "3/1/16"), ("b", "3/15/16")])
    _run(live_tables.live_lapsed_devices(spark, src, out, ckpt))
    assert reports() == set()  # day 14 of the quiet days isn't over
    _sessions(spark, src, [("b", "3/16/16")])
    _run(live_tables.live_lapsed_devices(spark, src, out, ckpt))
    first = reports()
    assert {r[:4] for r in first} == {("a", "2016-03-01", None, False)}
    _sessions(spark, src, [("a", "3/20/16")])
    _run(live_tables.live_lapsed_devices(spark, src, out, ckpt))
    assert {r[:4] for r in reports() - first} == {("a", "2016-03-01", "2016-03-20", False)}
    _sessions(spark, src, [("a", "3/10/16")])
    _run(live_tables.live_lapsed_devices(spark, src, out, ckpt))
    assert live_tables.read_live_lapsed_devices(spark, out).collect() == []
    assert ("a", "2016-03-01", True) in {(r[0], r[1], r[3]) for r in reports()}


def test_live_tables_write_few_files(spark, odd_dir, tmp_path):
    """One file for each date, however many tasks there were, and as many device folders as asked for."""
    raw = read_game_tables(spark, odd_dir).sessions
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    raw.repartition(6).write.parquet(src)
    _run(live_tables.live_daily_active_users(spark, src, out, str(tmp_path / "c1")))
    dates = live_tables.read_live_daily_active_users(spark, out).count()
    for table in ("pairs", "dau"):
        files = [f for _, _, names in os.walk(f"{out}/{table}") for f in names if f.endswith(".parquet")]
        assert dates <= len(files) <= dates + 1  # and the empty file that made the table
    _run(live_tables.live_user_rollup(spark, src, out, str(tmp_path / "c2"), folders=5))
    assert len([d for d in os.listdir(f"{out}/rollup/rows") if d.startswith("bucket=")]) == 5
