"""The command-line runner and the scale settings of the session."""

from __future__ import annotations

from playlytics import jobs
from playlytics.__main__ import job_functions, main
from playlytics.session import SCALE_SETTINGS


def test_every_public_job_is_runnable_from_the_command_line():
    found = job_functions()
    assert "cohort_retention" in found and "nightly_report_build" in found
    assert all(not name.startswith("_") for name in found)
    assert found["daily_active_users"] is jobs.daily_active_users


def test_list_names_every_job_with_its_summary(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(job_functions())
    assert all("\t" in line and line.split("\t", 1)[1] for line in lines)


def test_scale_settings_enable_adaptive_skew_handling():
    assert SCALE_SETTINGS["spark.sql.adaptive.enabled"] == "true"
    assert SCALE_SETTINGS["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert SCALE_SETTINGS["spark.ui.enabled"] == "false"
