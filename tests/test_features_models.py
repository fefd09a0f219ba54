"""Feature preparation and model invariants on small planted data."""

import random

from pyspark.sql import functions as F

from aidlens.operators import evaluate as E
from aidlens.operators import features as FT
from aidlens.operators import models as MD

SCHEMA = ("nem double, quintil_se4 int, cod_depe int, edad int, genero int, nacionalidad int, etnia int, "
          "obtuvo_beneficio int, anio_proceso int")


def _rows(n=600, seed=3):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        q = rnd.randint(1, 5)
        nem = float(rnd.randint(400, 700))
        y = 1 if rnd.random() < (0.85 - 0.15 * q + (nem - 550) / 600) else 0
        out.append((nem, q, rnd.randint(1, 6), rnd.randint(17, 30), rnd.randint(1, 2), rnd.choice([0, 0, 0, 1]),
                    1, y, 2024))
    out += [out[0]] * 40  # a heavily repeated profile
    return out


def test_split_quotas_and_partition_independence(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    a = FT.stratified_split(df)
    b = FT.stratified_split(df.repartition(7))
    counts = {r.obtuvo_beneficio: r["count"] for r in df.groupBy("obtuvo_beneficio").count().collect()}
    valid = {r.obtuvo_beneficio: r["count"] for r in a.where("split = 'valid'").groupBy("obtuvo_beneficio").count().collect()}
    for k, n in counts.items():
        assert valid[k] == int(0.2 * n + 0.5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == df.count()


def test_class_weights_balance(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    w = {r.obtuvo_beneficio: r for r in FT.class_weights(df).collect()}
    assa = w[0]["count"] * w[0].weight
    assert abs(assa - w[1]["count"] * w[1].weight) < 1e-9


def test_scaling_and_rare_fit(spark):
    df = spark.createDataFrame([(1.0, 1), (3.0, 1), (None, 2)] + [(2.0, 3)] * 97, "nem double, genero int")
    s = {r.column: r for r in FT.scaling_fit(df, ["nem"]).collect()}
    vals = [1.0, 3.0] + [2.0] * 97
    mean = sum(vals) / len(vals)
    assert abs(s["nem"].mean - mean) < 1e-12
    r = {r.value: r for r in FT.rare_category_fit(df, ["genero"]).collect()}
    assert r[3].kept and not r[2].kept and r[2].share == 0.01 or r[2].kept


def test_models_beat_baseline_and_bound_probabilities(spark):
    df = spark.createDataFrame(_rows(1500), SCHEMA)
    sp = FT.stratified_split(df)
    train, valid = sp.where("split='train'").drop("split"), sp.where("split='valid'").drop("split")
    for kind in ("logistic_regression", "decision_tree", "random_forest", "naive_bayes"):
        _, _, scored, _ = MD.fit_and_score(kind, train, valid, n_trees=20)
        r = scored.agg(F.min("probability"), F.max("probability")).collect()[0]
        assert 0.0 <= r[0] and r[1] <= 1.0
        auc = E.roc_auc(scored.withColumn("g", F.lit(1)), ["g"]).collect()[0].roc_auc
        assert auc > 0.6, kind


def test_feature_matrix_rejects_forbidden(spark):
    df = spark.createDataFrame(_rows(50), SCHEMA)
    try:
        FT.build_feature_matrix(df, 2024, 2024, numeric=("nem", "obtuvo_beneficio"))
        raise AssertionError("expected a refusal")
    except ValueError:
        pass
    m = FT.build_feature_matrix(df, 2024, 2024).collect()
    assert len(m[0].features) == 3 + 6 + 2 + 2


def test_split_quota_holds_with_one_profile_for_most_rows(spark):
    rows = spark.range(25_000).selectExpr("cast(if(id < 24000, 1, id) as int) x", "cast(id % 2 as int) obtuvo_beneficio")
    split = FT.stratified_split(rows)
    counts = {(r[0], r[1]): r[2] for r in split.groupBy("obtuvo_beneficio", "split").count().collect()}
    assert counts == {(0, "valid"): 2500, (0, "train"): 10_000, (1, "valid"): 2500, (1, "train"): 10_000}
    assert split.groupBy("x").count().where("x = 1").first()["count"] == 24_000


def test_training_matrix_learns_from_train_rows_only(spark):
    row = lambda split, cod, etnia: (split, 500.0, 3, cod, 18, 1, 0, etnia, 1)
    rows = [row("train", 1, 1)] * 120 + [row("train", 2, 5), row("train", None, None), row("valid", 1, 9), row("valid", 2, 5), row("valid", 7, 1)]
    df = spark.createDataFrame(rows, "split string, nem double, quintil_se4 int, cod_depe int, edad int, genero int, "
                                     "nacionalidad int, etnia int, obtuvo_beneficio int")
    out, fitted = FT.training_matrix(df)
    assert fitted["categories"] == {"cod_depe": ["-999", "1"], "genero": ["1"], "nacionalidad": ["0"], "etnia": ["1", "5"]}
    slots = {(r.split, r.cod_depe, r.etnia): r.features[3:] for r in out.collect()}
    assert slots["valid", 1, 9] == [0, 1, 1, 1, 0, 0] and slots["valid", 7, 1] == [1, 0, 1, 1, 1, 0]
    assert slots["train", 2, 5] == [1, 0, 1, 1, 0, 1] and slots["train", None, None] == [0, 0, 1, 1, 0, 0]
