"""Profiling statistics against NumPy on small frames with ties and nulls."""

import random

import numpy as np
import pytest

from aidlens.operators import profile as P

SCHEMA = "anio_proceso int, nem double, edad int, quintil_se4 int, obtuvo_beneficio int"


def _frame(spark, n=200, seed=11):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        nem = None if rnd.random() < 0.05 else float(rnd.choice(range(400, 700, 25)))
        edad = None if rnd.random() < 0.05 else rnd.randint(16, 30)
        rows.append((2024, nem, edad, rnd.randint(1, 5), rnd.randint(0, 1)))
    return spark.createDataFrame(rows, SCHEMA), rows


def _ranks(x):
    x = np.asarray(x, dtype=float)
    order = np.argsort(x, kind="mergesort")
    r = np.empty(len(x))
    r[order] = np.arange(1, len(x) + 1)
    for v in np.unique(x):
        m = x == v
        r[m] = r[m].mean()
    return r


def test_quantiles_match_numpy(spark):
    df, rows = _frame(spark)
    got = {r.column: r for r in P.numeric_summary(df).collect()}
    nem = np.array([r[1] for r in rows if r[1] is not None])
    assert got["nem"].q1 == round(float(np.percentile(nem, 25)), 4)
    assert got["nem"].median == round(float(np.percentile(nem, 50)), 4)
    assert got["nem"].std == round(float(np.std(nem, ddof=1)), 4)


def test_correlations_match_numpy(spark):
    df, rows = _frame(spark)
    pairs = [(r[1], r[2]) for r in rows if r[1] is not None and r[2] is not None]
    a, b = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs], dtype=float)
    pr = {(r.var_a, r.var_b): r for r in P.pearson_correlations(df).collect()}
    assert pr[("nem", "edad")].n == len(pairs)
    assert pr[("nem", "edad")].r == pytest.approx(round(float(np.corrcoef(a, b)[0, 1]), 4), abs=1e-4)
    assert pr[("edad", "nem")].r == pr[("nem", "edad")].r and pr[("nem", "nem")].r == 1.0
    sp = {(r.var_a, r.var_b): r for r in P.spearman_correlations(df).collect()}
    exp = float(np.corrcoef(_ranks(a), _ranks(b))[0, 1])
    assert sp[("nem", "edad")].rho == pytest.approx(round(exp, 4), abs=1e-4)


def test_constant_column_gives_null(spark):
    df = spark.createDataFrame([(2024, 500.0, 20, 1, 1), (2024, 510.0, 20, 2, 0), (2024, 520.0, 20, 3, 1)], SCHEMA)
    pr = {(r.var_a, r.var_b): r for r in P.pearson_correlations(df).collect()}
    assert pr[("nem", "edad")].r is None and pr[("edad", "edad")].r is None


def test_histogram_counts_add_up(spark):
    df, rows = _frame(spark)
    h = [r for r in P.feature_histograms(df).collect() if r.column == "nem"]
    assert len(h) == 60 and sum(r["count"] for r in h) == sum(1 for r in rows if r[1] is not None)
    nem = [r[1] for r in rows if r[1] is not None]
    counts, _ = np.histogram(nem, bins=60, range=(min(nem), max(nem)))
    assert [r["count"] for r in sorted(h, key=lambda r: r.bin)] == list(counts)
