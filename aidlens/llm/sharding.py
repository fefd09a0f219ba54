"""Sharding of documents by balanced label propagation: equal row counts, few separated copies.

Documents with equal texts are linked.  A large group of copies is cut into pieces of at most 1/64 of a
shard; in each round every piece looks at where its group's other pieces lie and asks to join the
fullest shard that still has room, and requests are granted up to the shard's quota.  Unlinked
documents then fill the shards up, so that row counts differ by one at most.

Null texts count as empty, which makes them copies of each other.  Repeated ids are separate rows, and
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aidlens.llm.common import written

GROUP = ["text_hash", "text_crc32", "size"]
PIECES_PER_SHARD = 64


def propagate(pieces: DataFrame, quota: DataFrame, rounds: int = 12) -> DataFrame:
    """Move ``pieces`` (group columns, piece, n, shard) towards the other pieces of their group.

    ``quota`` has the rows that each shard may take.  A piece only moves to a shard that holds more of
    its group (or as much, with a smaller number), so moves never go round in circles."""
    for _ in range(rounds):
        held = pieces.groupBy(*GROUP, F.col("shard").alias("to")).agg(F.sum("n").alias("near"))
        load = pieces.groupBy(F.col("shard").alias("to")).agg(F.sum("n").alias("load"))
        room = quota.join(load, "to", "left").select("to", (F.col("quota") - F.coalesce("load", F.lit(0))).alias("room"))
        rank = lambda near, shard: F.struct(near, -shard)
        here = held.select(*GROUP, F.col("to").alias("shard"), F.col("near").alias("here"))
        asked = (pieces.join(here, [*GROUP, "shard"]).join(held.join(room, "to"), GROUP)
                 .where((F.col("room") >= F.col("n")) & (rank(F.col("near"), F.col("to")) > rank(F.col("here"), F.col("shard"))))
                 .groupBy(*GROUP, "piece").agg(F.max(F.struct("near", (-F.col("to")).alias("_"), "to", "room", "n")).alias("best"))
                 .select(*GROUP, "piece", "best.*"))
        queue = Window.partitionBy("to").orderBy(F.col("near").desc(), *GROUP, "piece")
        granted = (asked.withColumn("taken", F.sum("n").over(queue)).where("taken <= room")
                   .select(*GROUP, "piece", "to"))
        moved = written(pieces.join(granted, [*GROUP, "piece"], "left")
                        .withColumn("moved", F.col("to").isNotNull())
                        .withColumn("shard", F.coalesce("to", "shard")).drop("to"), "shard-pieces")
        pieces = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return pieces


def numbered(rows: DataFrame, first: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``position``, counted from 0 within ``first``, without gathering a group in one task."""
    by = [*first, *order]
    sorted_rows = written(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                          .withColumn("part", F.spark_partition_id())
                          .withColumn("row", F.monotonically_increasing_id()), "numbered")
    spans = sorted_rows.groupBy(*first, "part").agg(F.min("row").alias("start"), F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy(*first).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*first, "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("start")).alias("shift"))
    # Sorted parts overlap in few groups: there are at most as many spans as parts and shards together.
    return (sorted_rows.join(F.broadcast(spans), [*first, "part"])
            .withColumn("position", F.col("row") + F.col("shift")).drop("part", "row", "shift"))


def assign_shards(docs: DataFrame, shards: int = 16, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``size`` (bytes and one), ``text_crc32``, ``shard`` and gapless ``slot`` of each document."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = written(docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
                               F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("text_hash")), "shard-rows")
    total = rows.count()
    target = [total // shards + (s < total % shards) for s in range(shards)]
    piece_rows = max(1, total // (shards * PIECES_PER_SHARD))
    copies = written(rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "shard-copies")
    # Fewer than shards * PIECES_PER_SHARD * 2 groups have that many rows, so this table is small at any scale.
    large = copies.where(F.col("copies") > piece_rows).withColumn("pieces", F.ceil(F.col("copies") / piece_rows))
    home = lambda *c: F.pmod(F.xxhash64(*c), F.lit(shards)).cast("int")
    rows = (rows.join(F.broadcast(large.drop("copies")), GROUP, "left")
            .withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.col("pieces"))).drop("pieces"))
    pieces = (rows.where(F.col("piece").isNotNull()).groupBy(*GROUP, "piece").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("shard", home(*GROUP, "piece")))
    small = (copies.where(F.col("copies") <= piece_rows).groupBy(home("text_hash").alias("to"))
             .agg(F.sum("copies").alias("small")))
    spark = docs.sparkSession
    quota = (spark.createDataFrame(list(enumerate(target)), "to int, target long").join(small, "to", "left")
             .select("to", (F.col("target") - F.coalesce("small", F.lit(0))).alias("quota")))
    placed = propagate(written(pieces, "shard-pieces"), written(quota, "shard-quota"))
    rows = rows.join(F.broadcast(placed.select(*GROUP, "piece", F.col("shard").alias("near"))), [*GROUP, "piece"], "left")
    rows = rows.select("doc_id", "size", "text_crc32", "text_hash", F.coalesce("near", home("text_hash")).alias("shard"),
                       F.col("near").isNull().alias("loose"))
    return filled_up(numbered(rows, ["shard"], ["loose", "text_hash", "doc_id"]), target)


def filled_up(rows: DataFrame, target: list[int]) -> DataFrame:
    """Send what lies beyond a shard's target to the free slots of the others, in order."""
    count = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}  # one row per shard
    over, free = [0], [0]
    for s, t in enumerate(target):
        over.append(over[-1] + max(0, count.get(s, 0) - t))
        free.append(free[-1] + max(0, t - count.get(s, 0)))
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    at = lambda values, i: F.get(longs(values), i)
    extra = F.when(F.col("position") >= at(target, F.col("shard")),
                   F.col("position") - at(target, F.col("shard")) + at(over, F.col("shard")))
    rows = rows.withColumn("extra", extra)
    to = F.size(F.filter(longs(free[1:]), lambda x: x <= F.col("extra")))
    rows = rows.withColumn("to", F.when(F.col("extra").isNotNull(), to))
    first_free = [count.get(s, 0) - free[s] for s in range(len(target))]
    return rows.select("doc_id", "size", "text_crc32", F.coalesce("to", "shard").alias("shard"),
                       F.when(F.col("to").isNotNull(), F.col("extra") + at(first_free, F.col("to")))
                       .otherwise(F.col("position")).cast("long").alias("slot"))
