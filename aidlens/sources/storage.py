"""Folder listings through Hadoop's file systems, for any path that Spark itself can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _folder(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    system, place = _folder(spark, path)
    return [s.getPath().getName() for s in system.listStatus(place)] if system.exists(place) else []


def signature(spark: SparkSession, path: str) -> tuple:
    """Name, size and modification time of every file at or under ``path``; changes when the data do."""
    system, place = _folder(spark, path)
    if not system.exists(place):
        return ()
    files, found = system.listFiles(place, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().getName(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))
