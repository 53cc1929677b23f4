"""The daily refresh (reruns, failures) and the shape of the physical plans."""

from __future__ import annotations

import pytest

from citypanel.plans import complaints, refresh
from tests.helpers import rows_of


def _snapshot(spark, names):
    return {n: rows_of(spark.table(n).toPandas(), spark.table(n).columns) for n in names}


def test_failed_stage_stops_later_stages(spark, tmp_path, monkeypatch):
    def broken(spark_, source_dir):
        raise ValueError("made-up failure")

    ran = []
    monkeypatch.setattr(refresh, "STAGES", (("bronze", broken), ("silver", lambda s, d: ran.append("silver"))))
    with pytest.raises(refresh.StageFailed):
        refresh.daily_refresh_run(spark, str(tmp_path))
    assert ran == []


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf001):
    for job in (complaints.complaints_per_parish_month, complaints.rolling_7day_complaints,
                complaints.incident_weather_at_hour):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "CartesianProduct" not in plan
