"""Evaluation and monitoring: brute-force checks and the reference's worked cases."""

import itertools
import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from aidlens.operators import evaluate as E
from aidlens.operators import monitor as M
from aidlens.plans import evaluate_jobs


def _scored(spark, pairs):
    return spark.createDataFrame([("m", 1, y, p) for y, p in pairs], "model_version string, anio int, label int, probability double")


def test_auc_and_ap_match_brute_force(spark):
    rnd = random.Random(7)
    pairs = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(300)]
    s = _scored(spark, pairs)
    auc = E.roc_auc(s, ["model_version", "anio"]).collect()[0].roc_auc
    pos = [p for y, p in pairs if y == 1]
    neg = [p for y, p in pairs if y == 0]
    exp = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert auc == pytest.approx(exp, abs=1e-12)
    ap = E.average_precision(s, ["model_version", "anio"]).collect()[0].average_precision
    exp_ap, prev_r = 0.0, 0.0
    for t in sorted({p for _, p in pairs}, reverse=True):
        tp = sum(1 for y, p in pairs if p >= t and y == 1)
        fp = sum(1 for y, p in pairs if p >= t and y == 0)
        r = tp / len(pos)
        exp_ap += (r - prev_r) * tp / (tp + fp)
        prev_r = r
    assert ap == pytest.approx(exp_ap, abs=1e-12)


def test_roc_curve_ends_at_one(spark):
    s = _scored(spark, [(1, 0.9), (0, 0.9), (0, 0.1), (1, 0.5)])
    c = sorted(E.roc_curve(s, ["model_version", "anio"]).collect(), key=lambda r: r.threshold)
    assert (c[0].tpr, c[0].fpr) == (1.0, 1.0) and c[-1].tp == 1 and c[-1].fp == 1


def test_published_confusion_counts(spark):
    df = spark.createDataFrame([(41096, 29129, 8650, 48459)], "tn long, fp long, fn long, tp long")
    m = E.metric_columns()
    r = df.select(*[m[k].alias(k) for k in ("recall", "precision", "f1")]).collect()[0]
    assert (round(r.recall, 6), round(r.precision, 6), round(r.f1, 6)) == (0.848535, 0.624568, 0.719526)


def test_sweep_thresholds_and_choice(spark):
    pairs = [(1, 0.29), (1, 0.7), (0, 0.25), (0, 0.3), (1, 0.58), (0, 0.6)]
    s = _scored(spark, pairs)
    sw = {round(r.threshold, 2): r for r in E.threshold_sweep(s, ["model_version", "anio"]).collect()}
    assert len(sw) == 46
    assert sw[0.29].tp == 3 and sw[0.3].tp == 2 and sw[0.7].tp == 1 and sw[0.25].fp == 3
    best = E.select_threshold(E.threshold_sweep(s, ["model_version", "anio"]), ["model_version", "anio"]).collect()[0]
    assert best.feasible and best.recall >= 0.8


def _psi(b, c, eps=1e-6):
    cats = sorted(set(b) | set(c), key=str)
    bs = [max(b.count(k) / len(b), eps) for k in cats]
    cs = [max(c.count(k) / len(c), eps) for k in cats]
    bs = [x / sum(bs) for x in bs]
    cs = [x / sum(cs) for x in cs]
    return sum((y - x) * math.log(y / x) for x, y in zip(bs, cs))


def test_categorical_psi_reference_case(spark):
    b = spark.createDataFrame([(1,)] * 90 + [(2,)] * 10, "f int")
    c = spark.createDataFrame([(1,)] * 10 + [(2,)] * 90, "f int")
    r = M.categorical_psi(b, c, ["f"]).collect()[0]
    assert round(r.psi, 6) == 3.515559


def test_numeric_psi_cases(spark):
    same = spark.createDataFrame([(float(v),) for v in list(range(100)) * 5], "x double")
    assert M.numeric_psi(same, same, ["x"]).collect()[0].psi < 0.01
    b = spark.createDataFrame([(float(v),) for v in range(1000)], "x double")
    c = spark.createDataFrame([(float(v),) for v in range(1000, 2000)], "x double")
    r = M.numeric_psi(b, c, ["x"]).collect()[0]
    assert round(r.psi, 6) == 12.433835 and r.bins == 10


def test_decay_and_status(spark):
    base = spark.createDataFrame([("m", 0.80, 0.15)], "model_version string, roc_auc double, fnr double")
    cur = spark.createDataFrame([("m", 0.78, 0.18)], "model_version string, roc_auc double, fnr double")
    d = {r.metric: r for r in M.performance_decay(base, cur, metrics=["roc_auc", "fnr"]).collect()}
    assert d["roc_auc"].degradation == 0.02 and d["roc_auc"].status == "watch"
    assert d["fnr"].degradation == 0.03 and d["fnr"].status == "watch"


def test_status_and_policy(spark):
    drift = spark.createDataFrame([("nem", 0.05, "stable", "stable")], "feature string, psi double, status string, overall_status string")
    decay = spark.createDataFrame([("average_precision", 0.027791, "watch", "watch")],
                                  "metric string, degradation double, status string, overall_status string")
    st = M.monitoring_status(drift, decay, "m").collect()
    assert len(st) == 1 and st[0].overall_status == "watch" and st[0].name == "average_precision"
    pol = M.policy_decision(M.monitoring_status(drift, decay, "m")).collect()[0]
    assert (pol.action, pol.model_allowed, pol.manual_review, pol.retrain) == ("continue_with_monitoring", True, False, False)
    odd = drift.withColumn("overall_status", F.lit("broken"))
    pol2 = M.policy_decision(M.monitoring_status(odd, decay, "m")).collect()[0]
    assert (pol2.action, pol2.model_allowed) == ("manual_review", False)


def test_reconcile(spark):
    a = spark.createDataFrame([("m", "stable", None)], "model_version string, overall_status string, x double")
    assert M.reconcile(a, a).count() == 0
    b = spark.createDataFrame([("m", "watch", None)], "model_version string, overall_status string, x double")
    rows = M.reconcile(a, b).collect()
    assert sorted(r.side for r in rows) == ["only_generated", "only_stored"]
    assert '"x":null' in rows[0].row_json


def test_psi_with_an_empty_side_is_null(spark):
    b = spark.createDataFrame([(1,), (2,)], "f int")
    c = spark.createDataFrame([], "f int")
    assert M.categorical_psi(b, c, ["f"]).collect()[0].psi is None


def test_empty_and_null_years_are_reported(spark):
    from aidlens.operators import monitor as M
    schema = "nem double, edad int, quintil_se4 int, cod_depe int, genero int, nacionalidad int, etnia int"
    full = spark.createDataFrame([(400.0 + i, 18 + i % 9, 1 + i % 5, 1, 1, 0, 1) for i in range(60)], schema)
    none = full.limit(0)
    unknown = full.selectExpr("cast(null as double) nem", "edad", "quintil_se4", "cod_depe", "genero", "nacionalidad", "etnia")
    for base, current in ((none, none), (full, none), (none, full)):
        rows = M.drift_report(base, current).collect()
        assert sorted(r.feature for r in rows) == sorted(M.MODEL_FEATURES)
        assert {(r.psi, r.status, r.overall_status) for r in rows} == {(None, "high_drift", "high_drift")}
    psi = {r.feature: r.psi for r in M.numeric_psi(unknown, full).collect()}
    assert psi["nem"] is None and abs(psi["edad"]) < 1e-9
    metrics = spark.createDataFrame([], "model_version string, " + ", ".join(f"{m} double" for m in M.DECAY_METRICS))
    rows = M.performance_decay(metrics, metrics, models=("m",)).collect()
    assert len(rows) == len(M.DECAY_METRICS) and {r.overall_status for r in rows} == {"high_degradation"}


def test_live_drift_equals_each_month_by_itself(spark):
    row = lambda i, month: (month, *[None if i % 11 == 0 else float(300 + i % (40 if month == "b" else 90)) if f == "nem" else float(i % 5 if month == "b" else i % 3)
                                     for f in M.MODEL_FEATURES])
    schema = "month string, " + ", ".join(f"{f} double" for f in M.MODEL_FEATURES)
    base, months = [row(i, "b") for i in range(400)], [row(i, m) for m, n in (("1", 150), ("2", 37)) for i in range(n)]
    baseline, current = spark.createDataFrame(base, schema), spark.createDataFrame(months, schema)
    found = {(r.month, r.feature): r for r in M.live_drift(
        M.value_counts(baseline, M.MODEL_FEATURES), M.value_counts(current, M.MODEL_FEATURES, ["month"]), "month").collect()}
    assert len(found) == 12 and found["2", "edad"].profiles == 37
    for month in ("1", "2"):
        for r in M.drift_report(baseline, current.where(F.col("month") == month)).collect():
            assert round(found[month, r.feature].psi, 6) == r.psi and found[month, r.feature].status == r.status
    nothing = M.value_counts(baseline.limit(0), M.MODEL_FEATURES)
    assert {(r.psi, r.status) for r in M.live_drift(nothing, M.value_counts(current, M.MODEL_FEATURES, ["month"]), "month").collect()} == {(None, "high_drift")}
    assert M.live_drift(nothing, M.value_counts(current.limit(0), M.MODEL_FEATURES, ["month"]), "month").count() == 0


def test_each_month_of_profiles_is_written_to_one_file(spark, tmp_path, monkeypatch):
    # Requests and applicants are made up for this test.
    body = '{"NEM": %d, "QUINTIL_SE4": 2, "COD_DEPE": 1, "EDAD": 20, "GENERO": 1, "NACIONALIDAD": 0}'
    rows = [(f"{month}-{i}", datetime(2025, month, 15), "/predict", body % (300 + i)) for month in (3, 4, 5) for i in range(60)]
    requests = spark.createDataFrame(rows, "request_id string, received_at timestamp, path string, body string").withColumn(
        "logged_at", F.col("received_at"))
    applicants = spark.createDataFrame([(2024, *[float(i % 3)] * 6) for i in range(50)],
                                       "anio_proceso int, " + ", ".join(f"{f} double" for f in M.MODEL_FEATURES))
    monkeypatch.setattr(evaluate_jobs.T, "score_requests", lambda *_: requests)
    monkeypatch.setattr(evaluate_jobs, "analytic", lambda *_: applicants)
    monkeypatch.setattr(evaluate_jobs, "work_dir", lambda *_: f"file://{tmp_path}/counts")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would hide that many tasks hold values of a month
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        found = evaluate_jobs.live_profile_drift(spark, "").collect()
    finally:
        spark.conf.set(merging, before)
    assert {r.profiles for r in found} == {60} and len(found) == 18
    assert [len(list(month.glob("*.parquet"))) for month in (tmp_path / "counts").glob("month=*")] == [1, 1, 1]
