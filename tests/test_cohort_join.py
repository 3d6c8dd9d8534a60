"""Session rows stream past the table of cohorts."""

from __future__ import annotations

from playlytics import jobs


def test_no_task_sorts_the_sessions(spark, small_dir):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = jobs.assign_cohorts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
