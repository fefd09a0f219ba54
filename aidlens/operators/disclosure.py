"""Risk that people can be found in a table without their keys."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reidentification_risk(rows: DataFrame, year: str, attributes: list[str], secret: str) -> DataFrame:
    """For each year and set of ``attributes`` that others may know: how well it tells people apart.

    Rows with equal values in the whole set form a group, NULL equal to NULL.  ``unique_rows`` are alone in theirs;
    in the groups of ``revealed_rows`` everyone has the same ``secret``.  Rows are counted for each different
    combination of values first, so only those are regrouped for every set."""
    profiles = rows.groupBy(year, *attributes).agg(
        F.count(F.lit(1)).alias("_n"), F.min(secret).alias("_low"), F.max(secret).alias("_high"))
    sets = [[year, *known] for size in range(1, len(attributes) + 1) for known in combinations(attributes, size)]
    named = F.concat_ws(",", *[F.when(F.grouping(a) == 0, a) for a in attributes])
    groups = profiles.groupingSets(sets, year, *attributes).agg(
        named.alias("attributes"), F.sum("_n").alias("_n"), (F.min("_low") == F.max("_high")).alias("_same"))
    return groups.groupBy(year, "attributes").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("groups"), F.min("_n").alias("smallest_group"),
        F.count_if(F.col("_n") == 1).alias("unique_rows"), F.sum(F.when(F.col("_same"), F.col("_n")).otherwise(0)).alias("revealed_rows"))
