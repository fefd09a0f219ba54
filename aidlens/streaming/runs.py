"""What the streaming jobs share: running over all available input, rewritable batch output, and clocks.

Spark keeps what a stream has to remember (ids seen, clients' quotas, open windows) in its own state store."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.functions.stats import prefix_max_before
from aidlens.sources.storage import child_names

STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """State in RocksDB, so that it may outgrow the executors' memory.  A stream reads the setting when it starts."""
    before = spark.conf.get(STORE_KEY, None)
    spark.conf.set(STORE_KEY, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STORE_KEY, before) if before else spark.conf.unset(STORE_KEY)


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None,
                  path: str | None = None) -> None:
    """Process everything available now, by ``handler(batch, batch_id)`` or into Parquet files at ``path``, and stop."""
    writer = stream.writeStream.trigger(availableNow=True).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(handler) if handler else writer.format("parquet").option("path", path)
    with _state_on_disk(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Write one batch's rows; a batch that is run again after a failure replaces them.

    Rows of one partition are brought together first, or each task would write a small file for each of them."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *partition_by).parquet(path))


def written_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows that a stream has written to ``path``; none if there was no input yet."""
    none = spark.createDataFrame([], schema)
    return spark.read.schema(none.schema).parquet(path).select(none.columns) if child_names(spark, path) else none


def latest_event(spark: SparkSession, path: str, before: int) -> int | None:
    """The ``clock`` of the last batch that was written before batch ``before``."""
    ids = [int(n.split("=")[1]) for n in child_names(spark, path) if n.startswith("batch_id=")]
    earlier = [i for i in ids if 0 <= i < before]
    if not earlier:
        return None
    return spark.read.parquet(f"{path}/batch_id={max(earlier)}").agg(F.max("clock")).first()[0]


def with_clocks(events: DataFrame, arrival: str, event_time: str, path: str, batch_id: int) -> DataFrame:
    """Add ``clock_before``, the latest event time among rows that arrived earlier, and ``clock``, the latest up to
    the end of this batch; both in microseconds.  Earlier batches are known by what they wrote to ``path``."""
    spark = events.sparkSession
    timed = events.withColumn("_arrival", F.unix_micros(arrival)).withColumn("_event", F.unix_micros(event_time))
    known = F.lit(latest_event(spark, path, batch_id)).cast("long")
    newest = F.lit(timed.agg(F.max("_event")).first()[0]).cast("long")
    return (prefix_max_before(timed, "_arrival", "_event", "_before")
            .withColumn("clock_before", F.greatest("_before", known)).withColumn("clock", F.greatest(newest, known))
            .drop("_arrival", "_event", "_before"))
