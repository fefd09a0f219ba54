"""Digests of tables: of whole groups in order, and of hash ranges to find where two tables differ."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELD_SEP, NULL_MARK = "\u001f", "\u0000"


def row_hash(df: DataFrame, exclude: tuple[str, ...] = ()) -> F.Column:
    """SHA-256 of a row's values in column order, joined by U+001F: NULL written as U+0000, integers in decimal,
    strings unchanged."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARK)) for c in df.columns if c not in exclude]
    return F.sha2(F.concat_ws(FIELD_SEP, *parts), 256)


def group_digests(lines: DataFrame, group: str, order: str, line: str) -> DataFrame:
    """For each ``group``: its ``rows``, and the SHA-256 of its lines in order, joined by line feeds.

    That hash needs all lines one after another.  They stream through it, so a group of any size takes no memory."""
    names = [group, "rows", "sha256"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, running = None, 0, hashlib.sha256()
        for batch in batches:
            done, kind = [], batch.schema
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if rows and key != current:
                    done.append((current, rows, running.hexdigest()))
                    rows, running = 0, hashlib.sha256()
                current = key
                running.update(b"\n" * (rows > 0) + text.encode())
                rows += 1
            yield made(done, kind)
        if rows:
            yield made([(current, rows, running.hexdigest())], kind)

    def made(done: list[tuple], kind: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*done)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind.field(0).type, pa.int64(), pa.string()))], names)

    ordered = lines.repartition(group).sortWithinPartitions(group, order).select(group, line)
    return ordered.mapInArrow(digest, ordered.select(group).schema.add("rows", "long").add("sha256", "string"))


def hashed(df: DataFrame, *columns: str) -> DataFrame:
    """``columns``, the hash of each row, and the part of the hash range that it falls into."""
    return df.select(*columns, row_hash(df).alias("hash")).withColumn("part", F.substring("hash", 1, 3))


def differing_parts(before: DataFrame, after: DataFrame, by: list[str]) -> DataFrame:
    """Which parts of two tables of ``hashed`` rows differ, by counts and sums over each part."""
    def digests(rows: DataFrame, side: str) -> DataFrame:
        number = F.conv(F.substring("hash", 4, 15), 16, 10).cast("decimal(38,0)")
        return rows.groupBy(*by, "part").agg(F.struct(F.count(F.lit(1)), F.sum(number)).alias(side))

    both = digests(before, "_before").join(digests(after, "_after"), [*by, "part"], "full")
    return both.where(~F.col("_before").eqNullSafe(F.col("_after"))).select(*by, "part")


def surplus_rows(before: DataFrame, after: DataFrame, by: list[str]) -> DataFrame:
    """How many rows ``after`` has more (added) and fewer (removed) than ``before``, for each ``by`` that differs.

    Tables are compared as multisets of rows.  Only parts with different digests are compared row by row."""
    before, after = hashed(before, *by), hashed(after, *by)
    both = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    surplus = (both.join(differing_parts(before, after, by), [*by, "part"], "left_semi")
               .groupBy(*by, "hash").agg(F.sum("_n").alias("_n")).where("_n != 0"))
    return surplus.groupBy(*by).agg(F.sum(F.greatest("_n", F.lit(0))).alias("added"),
                                    F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("removed"))
