"""Streams give the same as batch jobs, also when they stop in between and go on with later files."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from aidlens.streaming.runs import write_batch


def split_by(df, column, parts):
    """``df`` as Parquet files that follow one another by ``column``."""
    out = tempfile.mkdtemp(prefix="aidlens-stream-src-")
    cuts = df.select(F.percentile_approx(column, [i / parts for i in range(1, parts)]).alias("q")).first().q
    files = []
    for i, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        part = df if low is None else df.where(F.col(column) >= F.lit(low))
        part = part if high is None else part.where(F.col(column) < F.lit(high))
        part.coalesce(1).write.parquet(f"{out}/part{i}")
        files += [f"{out}/part{i}/{f}" for f in os.listdir(f"{out}/part{i}") if f.endswith(".parquet")]
    return files


class Arrivals:
    """A source folder into which files arrive between two runs of a stream."""

    def __init__(self, files):
        self.files, self.folder = list(files), tempfile.mkdtemp(prefix="aidlens-arrivals-")
        self.glob = f"{self.folder}/*.parquet"
        self.out = "file://" + tempfile.mkdtemp(prefix="aidlens-stream-out-")

    def next(self, n):
        for path in self.files[:n]:
            # Copied under a name that sorts by arrival, with a new modification time.
            shutil.copyfile(path, f"{self.folder}/{len(os.listdir(self.folder)):03}.parquet")
        del self.files[:n]


@pytest.fixture(scope="module")
def requests(spark, data_root):
    """Requests of which some are repeated with other values."""
    table = spark.read.parquet(f"{data_root}/odd/score_requests.parquet")
    return table, split_by(table, "logged_at", 4)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_batch_has_one_file_for_each_partition(spark):
    out = "file://" + tempfile.mkdtemp(prefix="aidlens-batch-")
    rows = spark.range(0, 400, numPartitions=8).select("id", (F.col("id") % 2).alias("day"))
    write_batch(rows, out, 3, "day")
    written = spark.read.parquet(out)
    assert written.count() == 400 and len(written.inputFiles()) == 2
