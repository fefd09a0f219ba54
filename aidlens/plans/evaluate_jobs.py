"""Evaluation and monitoring jobs over recorded batch scores and the cohort they score."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.operators import evaluate as E
from aidlens.operators import monitor as M
from aidlens.operators import requests as R
from aidlens.plans.cohort_jobs import analytic, staging
from aidlens.session import cut_lineage, work_dir
from aidlens.sources import tables as T

G = ["model_version", "anio"]
FROZEN_MODEL = "forest-2024a"
DEV_YEAR, HOLDOUT_YEAR = 2024, 2025


def scored(spark: SparkSession, data_dir: str, resolved_only: bool = True) -> DataFrame:
    return E.scored_rows(T.batch_scores(spark, data_dir), staging(spark, data_dir), resolved_only)


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.threshold_metrics(scored(spark, data_dir), G)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_curve(scored(spark, data_dir), G)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc(scored(spark, data_dir), G)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.average_precision(scored(spark, data_dir), G)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.threshold_sweep(scored(spark, data_dir), G)


def select_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.select_threshold(E.threshold_sweep(scored(spark, data_dir), G), G)


def leaderboard_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored(spark, data_dir)
    return E.leaderboard(E.threshold_metrics(s, G, 0.5), E.roc_auc(s, G), E.average_precision(s, G), G)


def variant_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.variant_winners(leaderboard_goals(spark, data_dir))


def temporal_holdout_eval(spark: SparkSession, data_dir: str, model_version: str = FROZEN_MODEL) -> DataFrame:
    s = scored(spark, data_dir).where(F.col("model_version") == model_version)
    return E.holdout_table(s, G)


def reproduction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    h = temporal_holdout_eval(spark, data_dir).where(F.col("anio") == DEV_YEAR)
    return E.reproduction_check(h)


def extreme_profile_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    st = staging(spark, data_dir)
    s = E.latest_scores(T.batch_scores(spark, data_dir)).join(
        st.select("anio", "mrun", "nem", "quintil_se4", "cod_depe", "edad", "genero", "nacionalidad"), ["anio", "mrun"])
    from aidlens.operators.explain import extreme_profiles
    return extreme_profiles(s, G)


def _years(spark, data_dir, b=DEV_YEAR, c=HOLDOUT_YEAR):
    st = staging(spark, data_dir)
    return st.where(F.col("anio") == b), st.where(F.col("anio") == c)


def categorical_psi(spark: SparkSession, data_dir: str, b: int = DEV_YEAR, c: int = HOLDOUT_YEAR) -> DataFrame:
    base, cur = _years(spark, data_dir, b, c)
    return M.categorical_psi(base, cur).select("feature", F.lit(b).alias("baseline_year"),
                                               F.lit(c).alias("current_year"), "categories", "psi")


def numeric_psi(spark: SparkSession, data_dir: str, b: int = DEV_YEAR, c: int = HOLDOUT_YEAR) -> DataFrame:
    base, cur = _years(spark, data_dir, b, c)
    return M.numeric_psi(base, cur).select("feature", F.lit(b).alias("baseline_year"),
                                           F.lit(c).alias("current_year"), "bins", "psi")


def approx_numeric_psi(spark: SparkSession, data_dir: str, b: int = DEV_YEAR, c: int = HOLDOUT_YEAR) -> DataFrame:
    base, cur = _years(spark, data_dir, b, c)
    p = M.numeric_psi(base, cur, approx_accuracy=10_000)
    return p.select("feature", F.lit(b).alias("baseline_year"), F.lit(c).alias("current_year"), "psi",
                    M.psi_status(F.col("psi")).alias("status"))


def drift_report(spark: SparkSession, data_dir: str, b: int = DEV_YEAR, c: int = HOLDOUT_YEAR) -> DataFrame:
    base, cur = _years(spark, data_dir, b, c)
    d = M.drift_report(base, cur)
    return d.select("feature", F.lit(b).alias("baseline_year"), F.lit(c).alias("current_year"), "psi",
                    "baseline_missing", "current_missing", "status", "max_psi", "overall_status")


def model_version_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = staging(spark, data_dir).select("anio", "mrun", F.col("obtuvo_beneficio_raw").alias(E.LABEL))
    return E.version_switch(E.latest_scores(T.batch_scores(spark, data_dir)), labels, E.DEFAULT_THRESHOLD)


def live_profile_drift(spark: SparkSession, data_dir: str, b: int = DEV_YEAR) -> DataFrame:
    """Whether each month's accepted profiles resemble the applicants of the model's training year.

    The months' value counts are written by month; a later run could add a month without reading the others."""
    requests = R.validate_score_requests(T.score_requests(spark, data_dir)).where("accepted and path = '/predict'")
    month = F.trunc("received_at", "month").alias("month")
    path = work_dir(spark, f"profile-counts-{uuid.uuid4().hex}")
    counts = M.value_counts(requests.select(month, *M.MODEL_FEATURES), M.MODEL_FEATURES, ["month"])
    # Rows of one month are brought together first, or each task would write a small file for every month.
    counts.hint("rebalance", "month").write.partitionBy("month").parquet(path)
    applicants = analytic(spark, data_dir).where(F.col("anio_proceso") == b)
    return M.live_drift(M.value_counts(applicants, M.MODEL_FEATURES), spark.read.schema(counts.schema).parquet(path), "month")


def performance_decay_report(spark: SparkSession, data_dir: str, model_version: str = FROZEN_MODEL,
                             b: int = DEV_YEAR, c: int = HOLDOUT_YEAR) -> DataFrame:
    h = temporal_holdout_eval(spark, data_dir, model_version)
    return M.performance_decay(h.where(F.col("anio") == b), h.where(F.col("anio") == c), models=(model_version,))


def _reports(spark: SparkSession, data_dir: str, model_version: str, b: int, c: int):
    """Drift and decay reports, checkpointed: both are a few rows, and cutting their
    lineage keeps the combining plans small."""
    drift = cut_lineage(drift_report(spark, data_dir, b, c))
    decay = cut_lineage(performance_decay_report(spark, data_dir, model_version, b, c))
    return drift, decay


def model_monitoring_status(spark: SparkSession, data_dir: str, model_version: str = FROZEN_MODEL) -> DataFrame:
    drift, decay = _reports(spark, data_dir, model_version, DEV_YEAR, HOLDOUT_YEAR)
    return M.monitoring_status(drift, decay, model_version)


def model_policy_decision(spark: SparkSession, data_dir: str, model_version: str = FROZEN_MODEL) -> DataFrame:
    return M.policy_decision(model_monitoring_status(spark, data_dir, model_version))


def year_over_year_monitoring(spark: SparkSession, data_dir: str, model_version: str = FROZEN_MODEL,
                              b: int = DEV_YEAR, c: int = HOLDOUT_YEAR) -> DataFrame:
    from aidlens.plans.monitoring_job import load_summary, write_reports
    out = work_dir(spark, f"monitoring-{uuid.uuid4().hex}")
    return load_summary(spark, write_reports(spark, data_dir, out, model_version, b, c))


def monitoring_artifact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate the monitoring summary, store it, and stop if a fresh run differs from it."""
    from aidlens.plans.monitoring_job import assert_reconciled, store_and_reconcile
    differing = store_and_reconcile(spark, data_dir)
    assert_reconciled(differing)
    return differing


def score_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.score_distribution_drift(E.latest_scores(T.batch_scores(spark, data_dir)),
                                      [((FROZEN_MODEL, DEV_YEAR), (FROZEN_MODEL, HOLDOUT_YEAR)),
                                       ((FROZEN_MODEL, HOLDOUT_YEAR), ("forest-2024b", HOLDOUT_YEAR))])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.calibration(scored(spark, data_dir), G)


def subgroup_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rates of the recorded scores for each group of applicants."""
    groups = ["genero", "quintil_se4", "cod_depe", "nacionalidad"]
    rows = scored(spark, data_dir).join(staging(spark, data_dir).select("anio", "mrun", *groups), ["anio", "mrun"])
    return E.subgroup_performance(rows, G, groups)
