"""Baselines, option effects, top factors and importances on rows worked out by hand."""

import pytest
from aidlens.operators import models as MD
from aidlens.plans import model_jobs

KEYED = "anio int, mrun string, feature string, attribution double"


def test_option_effects(spark):
    rows = [("forest", g, e, 0.7 + 0.1 * g - 0.04 * e, 0.5, 0.5, 0.2 * g) for g in (False, True) for e in (False, True)]
    grid = spark.createDataFrame(rows, "model string, group_cod_depe boolean, include_etnia boolean, roc_auc double, "
                                       "balanced_accuracy double, f1 double, recall double")
    found = {(r.option, r.metric): r.effect for r in model_jobs.option_effects(grid).collect()}
    assert found["group_cod_depe", "roc_auc"] == pytest.approx(0.1) and found["include_etnia", "roc_auc"] == pytest.approx(-0.04)
    assert found["group_cod_depe", "recall"] == pytest.approx(0.2) and found["include_etnia", "f1"] == 0


def test_trivial_baselines(spark):
    table = lambda ones, zeros: spark.createDataFrame([(1, i) for i in range(ones)] + [(0, i) for i in range(zeros)], f"{MD.LABEL} int, i int")
    assert [MD.majority_label(table(*n)) for n in ((3, 2), (2, 3), (2, 2))] == [1, 0, 1]
    label, scored = MD.majority_scores(table(1, 3), table(2, 2))
    metrics = MD.metrics_row(scored)
    assert label == 0 and (metrics["tp"], metrics["fp"], metrics["tn"], metrics["fn"]) == (0, 0, 2, 2)
    drawn = [r.probability for r in MD.stratified_scores(table(300, 700), table(1000, 1000)).collect()]
    assert set(drawn) == {0.0, 1.0} and 0.25 < sum(drawn) / len(drawn) < 0.35


def test_a_grid_measures_all_variants_on_the_same_rows(spark, small_dir, monkeypatch):
    monkeypatch.setattr(model_jobs, "GRID_TREES", 3)
    monkeypatch.setattr(model_jobs, "GRID_MODELS", ["decision_tree", "naive_bayes"])
    sizes = []
    measure = MD.metrics_row
    monkeypatch.setattr(MD, "metrics_row", lambda scored: sizes.append(scored.count()) or measure(scored))
    grid = model_jobs.train_baseline_grid(spark, small_dir, save=False).collect()
    model_jobs._GRIDS.clear()  # this small grid is of no use to others
    assert len(grid) == len(sizes) == 10 and len(set(sizes)) == 1
