"""Takes in a corrected delivery of the yearly extracts and rebuilds only the years that it changes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.functions.digests import surplus_rows
from aidlens.operators import cohort
from aidlens.operators.quality import dataset_fingerprint

CHANGES = ["applications_added", "applications_removed", "awards_added", "awards_removed"]


@dataclass(frozen=True)
class Delivery:
    """The yearly extracts as delivered at one time, and the award codes."""
    applications: DataFrame
    awards: DataFrame
    award_codes: DataFrame

    def of_years(self, years: list[int]) -> Delivery:
        chosen = F.col("anio").isin(years)
        return Delivery(self.applications.where(chosen), self.awards.where(chosen), self.award_codes)

    def years(self) -> DataFrame:
        return self.applications.select("anio").union(self.awards.select("anio")).distinct()


def read_staging(spark: SparkSession, out_dir: str, name: str = "staging") -> DataFrame:
    return spark.read.schema(cohort.STAGING_SCHEMA).parquet(f"{out_dir}/{name}").select(*cohort.STAGING_COLUMNS)


def write_years(delivery: Delivery, years: list[int], out_dir: str) -> None:
    """Build and write staging, analytic layer and source fingerprints of ``years``; other years stay as they are.

    Each year replaces its own folder, also when nothing of it is left."""
    part = delivery.of_years(years)
    built = cohort.cohort_staging(part.applications, part.awards, part.award_codes).select(*cohort.STAGING_COLUMNS)
    built.write.mode("overwrite").parquet(f"{out_dir}/built")
    staging = read_staging(built.sparkSession, out_dir, "built")
    analytic = cohort.analytic_layer(staging).select(*cohort.ANALYTIC_COLUMNS)
    sources = dataset_fingerprint({"applications": part.applications, "awards": part.awards}).persist()
    for year in years:
        for name, table, column in (("staging", staging, "anio"), ("analytic", analytic, "anio_proceso"), ("sources", sources, "anio")):
            table.where(F.col(column) == year).drop(column).write.mode("overwrite").parquet(f"{out_dir}/{name}/{column}={year}")
    sources.unpersist()


def changed_rows(before: Delivery, after: Delivery) -> DataFrame:
    """Per year of either delivery: how many rows the second has more and fewer than the first."""
    years = before.years().union(after.years()).distinct()
    for name in ("applications", "awards"):
        found = surplus_rows(getattr(before, name), getattr(after, name), ["anio"])
        years = years.join(found.withColumnsRenamed({c: f"{name}_{c}" for c in ("added", "removed")}), "anio", "left")
    return years.select("anio", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in CHANGES])


def refresh(before: Delivery, after: Delivery, out_dir: str) -> DataFrame:
    """Bring the layers in ``out_dir``, built from ``before``, to those of ``after``, and report on every year.

    The report says which years were rebuilt, and how many applicants' rows and labels changed."""
    spark = after.applications.sparkSession
    report = spark.createDataFrame(changed_rows(before, after).collect(), f"anio int, {', '.join(f'{c} long' for c in CHANGES)}")
    rebuilt = reduce(lambda a, b: a | b, [F.col(c) > 0 for c in CHANGES])
    years = [r["anio"] for r in report.where(rebuilt).collect()]
    values = [c for c in cohort.STAGING_COLUMNS if c not in ("anio", "mrun")]

    def rows(side: str) -> DataFrame:
        return read_staging(spark, out_dir).where(F.col("anio").isin(years)).select("anio", "mrun", F.struct(*values).alias(side))

    old = rows("old")
    old.write.mode("overwrite").parquet(f"{out_dir}/replaced")
    write_years(after, years, out_dir)
    old = spark.read.schema(old.schema).parquet(f"{out_dir}/replaced")
    label = "obtuvo_beneficio_raw"
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changes = old.join(rows("new"), ["anio", "mrun"], "full").groupBy("anio").agg(
        F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("staging_changed"),
        F.count_if(both & ~F.col(f"old.{label}").eqNullSafe(F.col(f"new.{label}"))).alias("labels_changed"))
    counts = read_staging(spark, out_dir).groupBy("anio").agg(F.count(F.lit(1)).alias("staging_rows"))
    return report.join(counts, "anio", "left").join(changes, "anio", "left").select(
        "anio", rebuilt.alias("rebuilt"), *CHANGES,
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("staging_rows", "staging_changed", "labels_changed")])
