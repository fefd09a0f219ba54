"""Forest fits that don't depend on the layout of the rows, and models saved for later sessions."""

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from aidlens.operators import models as MD
from aidlens.plans import model_jobs


@pytest.fixture(scope="module")
def rows(spark):
    values = [(float(i % 97), float(i * 7 % 13), i % 3 == 0 or i % 7 == 0) for i in range(900)]
    return spark.createDataFrame([(Vectors.dense(a, b), int(y)) for a, b, y in values], ["features", MD.LABEL])


def test_equal_scores_from_any_layout(rows):
    def scores(layout):
        model = MD.estimator("random_forest", 900, 128, 15).fit(MD.fixed_layout(layout, 900))
        return [r.probability[1] for r in model.transform(rows).select("probability").collect()]

    assert scores(rows.coalesce(1)) == pytest.approx(scores(rows.repartition(5).orderBy(F.rand(3))), abs=1e-12)


def test_every_distinct_value_may_be_a_split(spark):
    train = spark.range(5000).select(F.col("id").cast("double").alias("nem"), F.lit(1.0).alias("edad"))
    assert MD.max_bins(train) == 5001
    repeated = spark.range(40_000).select((F.col("id") % 50).alias("nem"), F.lit(1.0).alias("edad"))
    assert MD.max_bins(repeated) ** 2 > 40_000  # else splits would come from a sample


def test_a_saved_model_is_loaded_and_scores_alike(spark, small_dir, monkeypatch):
    monkeypatch.setattr(model_jobs, "FROZEN_TREES", 5)
    first = model_jobs.score_applicants_batch(spark, small_dir)
    before = first.collect()
    model_jobs._FROZEN.clear()  # as in a new session
    monkeypatch.setattr(model_jobs, "fit_frozen_model", None)
    again = model_jobs.score_applicants_batch(spark, small_dir).collect()
    assert before and sorted(before) == sorted(again) == sorted(first.collect())


@pytest.mark.parametrize("kind", ["decision_tree", "random_forest"])
def test_rows_keep_their_node_from_level_to_level(rows, kind):
    model = MD.estimator(kind, 900, 128, 15)
    assert model.getCacheNodeIds()
    kept, walked = (m.fit(MD.fixed_layout(rows, 900)).toDebugString.split("\n", 1)[1] for m in (model, model.copy({model.cacheNodeIds: False})))
    assert kept == walked  # only the time differs
