"""Plan helpers: size-checked broadcast, long-format reshaping and rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is ever broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after counting it under ``max_rows``; else leave the
    join to a shuffle.  Use for catalogs and fitted parameter tables."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def unpivot_columns(df: DataFrame, ids: list[str], cols: list[str], name: str = "column",
                    value: str = "value", cast: str | None = None) -> DataFrame:
    """Long format: one row per (ids, column) with the value, optionally cast."""
    items = [F.struct(F.lit(c).alias(name), (F.col(c).cast(cast) if cast else F.col(c)).alias(value))
             for c in cols]
    return df.select(*ids, F.explode(F.array(*items)).alias("_kv")).select(*ids, f"_kv.{name}", f"_kv.{value}")


def rows_from_structs(df: DataFrame, ids: list[str], structs: list[Column]) -> DataFrame:
    """Turn one wide row into several rows given as structs of the same shape."""
    return df.select(*ids, F.explode(F.array(*structs)).alias("_r")).select(*ids, "_r.*")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
