"""Jobs that stop on an alarm or a difference, and those that write rows apart."""

import pytest
from aidlens.plans import evaluate_jobs, monitoring_job


def test_a_differing_monitoring_report_stops_the_run(spark, small_dir, monkeypatch):
    differing = spark.createDataFrame([("only_stored", '{"action":"continue"}')], "side string, row_json string")
    monkeypatch.setattr(monitoring_job, "store_and_reconcile", lambda *_: differing)
    with pytest.raises(AssertionError, match="continue"):
        evaluate_jobs.monitoring_artifact_check(spark, small_dir)
    monkeypatch.setattr(monitoring_job, "store_and_reconcile", lambda *_: differing.limit(0))
    assert evaluate_jobs.monitoring_artifact_check(spark, small_dir).count() == 0
