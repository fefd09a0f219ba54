"""Materialised cohort layers.

The staging layer is built once per data folder and session, written partitioned by
``anio`` to the shared checkpoint folder, and read back by every downstream job, the way
each stage of the workflow hands over to the next through written Parquet.  The key
includes each input file's size and modification time, so changed inputs rebuild it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aidlens.operators import cohort
from aidlens.session import work_dir
from aidlens.sources import tables as T
from aidlens.sources.storage import signature

_BUILT: dict[tuple, tuple[str, object]] = {}
_INPUTS = ("applications", "awards", "award_codes")


def input_signature(spark: SparkSession, data_dir: str) -> tuple:
    return tuple(signature(spark, f"{data_dir.rstrip('/')}/{name}.parquet") for name in _INPUTS)


def staging_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), input_signature(spark, data_dir))
    hit = _BUILT.get(key)
    if hit is None:
        df = cohort.cohort_staging(T.applications(spark, data_dir), T.awards(spark, data_dir),
                                   T.award_codes(spark, data_dir)).select(*cohort.STAGING_COLUMNS)
        path = work_dir(spark, f"layers-{uuid.uuid4().hex}/staging")
        df.write.mode("overwrite").partitionBy("anio").parquet(path)
        hit = (path, df.schema)
        _BUILT[key] = hit
    path, schema = hit
    return spark.read.schema(schema).parquet(path).select(*cohort.STAGING_COLUMNS)
