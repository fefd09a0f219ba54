"""Models saved with their preprocessing, and their tests on later years."""

import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from aidlens.operators import features as FT
from aidlens.operators import models as MD
from aidlens.plans import model_jobs
from aidlens.plans.cohort_jobs import analytic


@pytest.fixture(scope="module")
def usable(spark, small_dir):
    columns = [*model_jobs.MODEL_FEATURES, FT.LABEL, FT.Y]
    return FT.complete_rows(analytic(spark, small_dir), model_jobs.MODEL_FEATURES).select(*columns).where("anio_proceso >= 2023").persist()


def test_the_saved_pipeline_scores_raw_profiles_like_the_forest(spark, usable):
    design, model = MD.forest_pipeline(usable, n_trees=5)
    path = tempfile.mkdtemp(prefix="aidlens-pipeline-") + "/model"
    model.save(path)
    keep = [*model_jobs.MODEL_FEATURES, FT.LABEL]
    plain = model.stages[-1].transform(MD.featurize(usable, design, keep=keep))
    loaded = PipelineModel.load(path).transform(usable.withColumn("extra", F.lit(1)))
    rows = lambda df: sorted(map(tuple, df.select(*keep, F.round(MD.probability_of_one(df), 12)).collect()))
    assert rows(loaded) == rows(plain) and len(rows(plain)) == usable.count()
    unseen = spark.createDataFrame([(500.0, 2, 99, 20, None, 1), (None, 2, 1, 20, 1, 1)],
                                   "nem double, quintil_se4 int, cod_depe int, edad int, genero int, nacionalidad int")
    assert model.transform(unseen).count() == 1  # without a number there is no score


def test_nothing_is_learned_from_the_held_out_year(spark, small_dir):
    for learn in (model_jobs.split, model_jobs.prepare_training_matrix,
                  lambda *a: model_jobs.fit_frozen_model(*a[:2], "unused", a[2])):
        with pytest.raises(ValueError, match="held out"):
            learn(spark, small_dir, 2025)
