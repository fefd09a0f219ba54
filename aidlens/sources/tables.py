"""Parquet table access by name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications")


def awards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "awards")


def award_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "award_codes")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_scores")
