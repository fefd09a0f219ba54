"""Profiling jobs over the analytic layer of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidlens.operators import profile
from aidlens.plans.cohort_jobs import analytic


def structure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.structure_profile(analytic(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_summary(analytic(spark, data_dir))


def numeric_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_summary_by_label(analytic(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.iqr_outliers(analytic(spark, data_dir))


def category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_rates(analytic(spark, data_dir))


def rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rare_categories(analytic(spark, data_dir))


def rate_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rate_by_score_band(analytic(spark, data_dir))


def effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.effect_size(analytic(spark, data_dir))


def pearson_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.pearson_correlations(analytic(spark, data_dir))


def spearman_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.spearman_correlations(analytic(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_histograms(analytic(spark, data_dir))


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_statistics(analytic(spark, data_dir))


def rate_by_school_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rate_by_school_group(analytic(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_numeric_quantiles(analytic(spark, data_dir))
