"""Cohort build jobs over a data folder holding applications, awards and award_codes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.operators import cohort, contracts, dashboard, quality
from aidlens.session import work_dir
from aidlens.sources import tables as T


def _inputs(spark: SparkSession, data_dir: str):
    return T.applications(spark, data_dir), T.awards(spark, data_dir), T.award_codes(spark, data_dir)


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging layer of the folder, built once and then read from its written copy."""
    from aidlens.plans.layers import staging_layer
    return staging_layer(spark, data_dir)


def staging_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging layer as one lazy plan from the raw extracts."""
    apps, aw, codes = _inputs(spark, data_dir)
    return cohort.cohort_staging(apps, aw, codes)


def analytic(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.analytic_layer(staging(spark, data_dir))


def build_cohort_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_plan(spark, data_dir).select(*cohort.STAGING_COLUMNS)


def build_analytic_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytic(spark, data_dir).select(*cohort.ANALYTIC_COLUMNS)


def etl_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    apps, aw, codes = _inputs(spark, data_dir)
    return cohort.etl_year_metrics(apps, aw, codes, staging=staging(spark, data_dir))


def award_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    _, aw, codes = _inputs(spark, data_dir)
    return cohort.award_rollup(aw, codes).drop("_unknown_codes")


def award_code_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    _, aw, codes = _inputs(spark, data_dir)
    return cohort.classify_award_codes(aw, codes)


def unknown_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, aw, codes = _inputs(spark, data_dir)
    return cohort.unknown_code_audit(aw, codes)


def unknown_only_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    _, aw, codes = _inputs(spark, data_dir)
    return cohort.unknown_only_applicants(aw, codes)


def match_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.match_breakdown(staging(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.label_distribution(staging(spark, data_dir))


def multi_award_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.multi_award_count(staging(spark, data_dir))


def award_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.award_type_mix(staging(spark, data_dir))


def track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.track_counts(T.applications(spark, data_dir))


def dashboard_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.yearly_summary(staging(spark, data_dir))


def dashboard_rate_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.rate_by_dimension(staging(spark, data_dir))


def dashboard_variable_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.variable_coverage(T.applications(spark, data_dir))


def benefit_rate_by_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.benefit_rate_by_quintile(staging(spark, data_dir))


def rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.rate_by_region(staging(spark, data_dir))


def applicant_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts.applicant_contract_check(T.applications(spark, data_dir))


def award_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts.award_contract_check(T.awards(spark, data_dir))


def duplicate_key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts.duplicate_key_gate(T.applications(spark, data_dir))


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.approx_distinct_applicants(T.applications(spark, data_dir))


def write_analytic(analytic_df: DataFrame, path: str) -> None:
    """Write the analytic layer partitioned by year, replacing only the years written.

    Refuses a key column and any label other than 0 or 1 (a few offending rows at most
    reach the driver)."""
    cohort.assert_no_key(analytic_df)
    bad = analytic_df.where(F.col("obtuvo_beneficio").isNull() | ~F.col("obtuvo_beneficio").isin(0, 1)).limit(1).count()
    if bad:
        raise ValueError("analytic layer holds labels other than 0 or 1")
    (analytic_df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("anio_proceso").parquet(path))


def publish_cohort(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The cohort build with its outputs: staging by year, the analytic layer by year, the
    rows set aside for a null key, and each year's run metrics.  Stopped years write nothing,
    and rerunning replaces only the years rebuilt."""
    apps, aw, codes = _inputs(spark, data_dir)
    st = staging(spark, data_dir)
    (st.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("anio")
     .parquet(f"{out_dir}/staging"))
    write_analytic(cohort.analytic_layer(spark.read.schema(st.schema).parquet(f"{out_dir}/staging")).select(*cohort.ANALYTIC_COLUMNS),
                   f"{out_dir}/analytic")
    (cohort.null_key_rows(apps).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("anio").parquet(f"{out_dir}/set_aside_null_keys"))
    metrics = cohort.etl_year_metrics(apps, aw, codes, staging=st)
    metrics.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("anio").json(
        f"{out_dir}/run_metrics")
    return spark.read.schema(metrics.schema).json(f"{out_dir}/run_metrics")


def reapplicant_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.reapplicant_transitions(staging(spark, data_dir))


def dashboard_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's whole data document as one JSON file and return its items as read back."""
    doc = dashboard.document(staging(spark, data_dir), T.applications(spark, data_dir))
    path = work_dir(spark, f"dashboard-{uuid.uuid4().hex}")
    doc.coalesce(1).write.json(path)
    return dashboard.document_items(spark.read.schema(doc.schema).json(path))


def publish_cohort_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, build and write every year, and return what became of each: published, alarm or stopped."""
    apps, aw, _ = _inputs(spark, data_dir)
    out = work_dir(spark, f"cohort-{uuid.uuid4().hex}")
    publish_cohort(spark, data_dir, out)
    failed = (contracts.applicant_contract_check(apps).unionByName(contracts.award_contract_check(aw))
              .where("severity = 'error' and failed").select("anio", "check")
              .unionByName(contracts.duplicate_key_gate(apps).where(~F.col("passed"))
                           .select("anio", F.lit("duplicate_key_gate").alias("check"))))
    reasons = failed.groupBy("anio").agg(F.array_join(F.sort_array(F.collect_set("check")), ",").alias("stop_reason"))
    staged = staging(spark, data_dir)
    report = quality.data_quality_report(apps, staged, cohort.analytic_layer(staged))
    report.write.partitionBy("anio").json(f"{out}/quality_report")
    alarms = (spark.read.schema(report.schema).json(f"{out}/quality_report").where("alarm")
              .select("anio", F.lit(True).alias("alarm")).distinct())
    counts = {
        "set_aside": cohort.null_key_rows(apps).select("anio"),
        "staging_rows": spark.read.schema("mrun string, anio int").parquet(f"{out}/staging").select("anio"),
        "analytic_rows": spark.read.schema("nem double, anio_proceso int").parquet(f"{out}/analytic")
                              .select(F.col("anio_proceso").alias("anio")),
    }
    years = apps.select("anio").distinct().join(reasons, "anio", "left").join(alarms, "anio", "left")
    for name, rows in counts.items():
        years = years.join(rows.groupBy("anio").agg(F.count(F.lit(1)).alias(name)), "anio", "left")
    status = F.when(F.col("stop_reason").isNotNull(), "stopped").when(F.col("alarm"), "alarm").otherwise("published")
    return years.select("anio", status.alias("status"), "stop_reason",
                        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in counts])
