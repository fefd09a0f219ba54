"""The monitoring job with its written reports: drift, decay, status and policy tables,
a checked reload with a fixed schema, and reconciliation against the stored copy."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from aidlens.operators import monitor as M
from aidlens.session import work_dir

SUMMARY_SCHEMA = StructType([
    StructField("model_version", StringType()), StructField("baseline_year", IntegerType()),
    StructField("current_year", IntegerType()), StructField("max_psi", DoubleType()),
    StructField("drift_status", StringType()), StructField("max_degradation", DoubleType()),
    StructField("performance_status", StringType()), StructField("overall_status", StringType()),
    StructField("alerts", IntegerType()), StructField("action", StringType()),
    StructField("model_allowed", BooleanType()),
])
REQUIRED_FIELDS = ["model_version", "overall_status", "drift_status", "performance_status", "action",
                   "model_allowed"]


def write_reports(spark: SparkSession, data_dir: str, out_dir: str, model_version: str = "forest-2024a",
                  b: int = 2024, c: int = 2025) -> str:
    """Write the four reports and the summary as JSON under ``out_dir``; returns the summary path."""
    from aidlens.plans import evaluate_jobs as J
    drift, decay = J._reports(spark, data_dir, model_version, b, c)
    status = M.monitoring_status(drift, decay, model_version)
    policy = M.policy_decision(status)
    summary = M.year_over_year_summary(drift, decay, status, policy, model_version, b, c)
    for name, df in (("drift", drift), ("decay", decay), ("status", status), ("policy", policy),
                     ("summary", summary)):
        df.coalesce(1).write.mode("overwrite").json(f"{out_dir}/{name}")
    return f"{out_dir}/summary"


def load_summary(spark: SparkSession, path: str) -> DataFrame:
    """Reload a written summary with its fixed schema; fail when a required field is missing."""
    df = spark.read.schema(SUMMARY_SCHEMA).json(path)
    cond = None
    for f in REQUIRED_FIELDS:
        c = F.col(f).isNull()
        cond = c if cond is None else cond | c
    bad = df.where(cond).limit(1).collect()
    if bad or df.limit(1).count() == 0:
        raise ValueError(f"monitoring report at {path} lacks a required field")
    return df


def store_and_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a regenerated summary, then reconcile a fresh regeneration with the stored copy."""
    from aidlens.plans import evaluate_jobs as J
    out = work_dir(spark, f"monitoring-{uuid.uuid4().hex}")
    stored = load_summary(spark, write_reports(spark, data_dir, out))
    drift, decay = J._reports(spark, data_dir, "forest-2024a", 2024, 2025)
    status = M.monitoring_status(drift, decay, "forest-2024a")
    generated = M.year_over_year_summary(drift, decay, status, M.policy_decision(status), "forest-2024a", 2024, 2025)
    return M.reconcile(stored, generated.select(*[F.col(f.name).cast(f.dataType) for f in SUMMARY_SCHEMA]))


def assert_reconciled(diff: DataFrame) -> None:
    """Fail if a report differs from its stored copy, naming how many rows do and the first of them."""
    rows = diff.limit(20).collect()
    if rows:
        raise AssertionError(f"monitoring report differs from its stored copy in {diff.count()} rows, such as "
                             + "; ".join(r.row_json for r in rows))
