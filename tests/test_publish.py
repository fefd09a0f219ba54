"""Publishing the cohort layers: partitioned writes, refusals and reruns."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aidlens.plans import cohort_jobs


def test_publish_and_rerun(spark, small_dir):
    out = tempfile.mkdtemp(prefix="aidlens-publish-")
    years = cohort_jobs.publish_cohort(spark, small_dir, out).count()
    first = Counter(tuple(r) for r in spark.read.parquet(f"{out}/analytic").collect())
    cohort_jobs.publish_cohort(spark, small_dir, out)
    a2 = spark.read.parquet(f"{out}/analytic")
    assert Counter(tuple(r) for r in a2.collect()) == first
    assert "mrun" not in a2.columns
    assert years == spark.read.parquet(f"{small_dir}/applications.parquet").select("anio").distinct().count()


def test_refusals(spark):
    out = tempfile.mkdtemp(prefix="aidlens-refuse-")
    df = spark.createDataFrame([(1, 2024, "x")], "obtuvo_beneficio int, anio_proceso int, mrun string")
    with pytest.raises(ValueError):
        cohort_jobs.write_analytic(df, out)
    bad = spark.createDataFrame([(2, 2024)], "obtuvo_beneficio int, anio_proceso int")
    with pytest.raises(ValueError):
        cohort_jobs.write_analytic(bad, out)
