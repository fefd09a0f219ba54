"""The yearly profiling job: every profile table of the analytic layer, written as one
report folder per year (JSON partitioned by year), with an index of what was written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.operators import profile as P
from aidlens.operators import quality as Q
from aidlens.plans.cohort_jobs import analytic
from aidlens.session import work_dir

SECTIONS = {
    "structure": P.structure_profile, "numeric_summary": P.numeric_summary,
    "numeric_by_label": P.numeric_summary_by_label, "iqr_outliers": P.iqr_outliers,
    "category_rates": P.category_rates, "rare_categories": P.rare_categories,
    "score_bands": P.rate_by_score_band, "effect_size": P.effect_size,
    "pearson": P.pearson_correlations, "spearman": P.spearman_correlations,
    "histograms": P.feature_histograms, "box_statistics": P.box_statistics,
    "school_groups": P.rate_by_school_group, "implausible_values": Q.implausible_value_audit,
}


def write_profile_report(a: DataFrame, out_dir: str) -> DataFrame:
    """Write each section partitioned by year; return (anio_proceso, section, rows)."""
    index = None
    for name, fn in SECTIONS.items():
        path = f"{out_dir}/{name}"
        section = fn(a)
        section.write.mode("overwrite").partitionBy(P.Y).json(path)
        written = (a.sparkSession.read.schema(section.schema).json(path)
                   .groupBy(P.Y).agg(F.count(F.lit(1)).alias("rows")))
        part = written.select(F.col(P.Y).cast("int").alias(P.Y), F.lit(name).alias("section"), "rows",
                              F.lit(path).alias("path"))
        index = part if index is None else index.unionByName(part)
    return index


def eda_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analytic(spark, data_dir)
    return write_profile_report(a, work_dir(spark, f"eda-{uuid.uuid4().hex}"))
