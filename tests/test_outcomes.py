"""Calibration, subgroup rates, reapplicants and the dashboard document on rows worked out by hand."""

import pytest

from aidlens.operators import cohort, dashboard
from aidlens.operators import evaluate as E


def test_calibration_bins(spark):
    scores = [0.0, 0.1, 0.3, 0.35, 0.7, 1.0, float("nan"), 1.2]
    df = spark.createDataFrame([("m", p, i % 2) for i, p in enumerate(scores)], "m string, probability double, label int")
    rows = {r.bin: r for r in E.calibration(df, ["m"]).collect()}
    assert {b: r.n for b, r in rows.items()} == {0: 1, 1: 1, 3: 2, 7: 1, 9: 1}
    assert rows[3].gap == pytest.approx(0.325 - 0.5)
    assert rows[0].brier == pytest.approx((0 + 0.81 + 0.09 + 0.65**2 + 0.49 + 0) / 6)
    assert rows[0].calibration_error == pytest.approx((0 + 0.9 + 2 * 0.175 + 0.7 + 0) / 6)


def test_subgroups_and_missing_values(spark):
    rows = [(1, 0.9, 1), (1, 0.1, 1), (1, 0.5, 0), (None, 0.9, 0)]
    df = spark.createDataFrame([("m", *r) for r in rows], "m string, genero int, probability double, label int")
    found = {r.category: r for r in E.subgroup_performance(df, ["m"], ["genero"]).collect()}
    one, unknown = found["1"], found["unknown"]
    assert (one.n, one.positives, one.recall, one.false_positive_rate, one.precision, one.recall_gap) == (3, 2, 0.5, 1.0, 0.5, 0.0)
    assert (unknown.recall, unknown.recall_gap, unknown.precision, unknown.selected_rate) == (None, None, 0.0, 1.0)


def test_reapplicants(spark):
    rows = [(2020, "a", 1), (2020, "b", 0), (2020, "c", None), (2020, "d", 1), (2021, "a", 1), (2021, "b", 1), (2021, "c", 0),
            (2021, "d", 0), (2021, "e", 1), (2021, "f", 0), (2021, "g", None), (2023, "a", 1)]
    df = spark.createDataFrame(rows, "anio int, mrun string, obtuvo_beneficio_raw int")
    (r,) = cohort.reapplicant_transitions(df).collect()
    assert tuple(r) == (2021, 7, 4, 1, 1, 1, 0, 1, 0.5, 1.0, 0.5)


def test_document_holds_every_item(spark, small_dir):
    from aidlens.plans import cohort_jobs as J
    doc = {(r.section, r.anio, r.item): r for r in J.dashboard_document(spark, small_dir).collect()}
    rates = J.dashboard_rate_by_dimension(spark, small_dir).collect()
    for r in rates:
        item = doc[dashboard.RATE_SECTIONS[r.dimension], r.anio, r.categoria]
        assert (item.casos, item.beneficiarios, item.tasa_beneficio_pct) == (r.casos, r.beneficiarios, r.tasa_beneficio_pct)
    years, coverage = J.dashboard_yearly_summary(spark, small_dir).count(), J.dashboard_variable_coverage(spark, small_dir).count()
    assert len(doc) == len(rates) + years + coverage
