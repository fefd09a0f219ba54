"""Repeated runs of lines: found by fingerprints of lines, deleted after their first occurrence.

Each document is a sequence of hashed lines (blank lines left out; case and spacing ignored).  A line of
ten words or more is a fingerprint by itself, a shorter one together with the next line.  So any repeated
long line and any run of two lines or more is found wherever it occurs; a single short line may recur by
chance and stays.  Fingerprints are joined to their first occurrence in the order of ids and lines, the
match is extended up and down as far as the lines agree, and the later run goes.
Every deleted line has an equal line before it, so no content is lost.

Null and empty texts have no lines.  A repeated id is one document whose rows are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.functions.plan import bounded_broadcast
from aidlens.llm.common import column_names, written
from aidlens.llm.hashing import chunks, mix, word_hashes

LONG_LINE = 10  # words


def fingerprints(lines: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys of a text's fingerprints; only a short last line has none."""
    long = n_words >= LONG_LINE
    following = np.append(lines[1:], np.uint64(0))
    keys = mix(lines * np.uint64(3) + np.where(long, np.uint64(1), following))
    at = np.flatnonzero(long | (np.arange(len(lines)) < len(lines) - 1))
    return at, keys[at]


def line_hashes(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Hash, number and count of words of each line with a word, and the bounds of each text's."""
    split = [t.split("\n") for t in texts]
    word, ends = word_hashes(pa.array([line for s in split for line in s], pa.string()))
    order = np.arange(len(word)) - np.repeat(ends[:-1], np.diff(ends))
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(word + order.astype(np.uint64)), dtype=np.uint64)])
    used = np.flatnonzero(np.diff(ends))
    bounds = np.cumsum([0, *map(len, split)])
    number = used - np.repeat(bounds[:-1], np.diff(bounds))[used]
    return mix(total[ends[used + 1]] - total[ends[used]]), number, np.diff(ends)[used], np.searchsorted(used, bounds)


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunks(batch.column("text")):
            rows = batch.slice(start, stop - start)
            value, number, n_words, bounds = line_hashes([t or "" for t in rows.column("text").to_pylist()])
            at, keys = zip(*[fingerprints(value[a:b], n_words[a:b]) for a, b in zip(bounds[:-1], bounds[1:])])
            marks = np.cumsum([0, *map(len, at)]).astype(np.int32)
            lists = lambda ends, x: pa.ListArray.from_arrays(ends.astype(np.int32), x)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), lists(bounds, value.view(np.int64)), lists(bounds, number.astype(np.int32)),
                 lists(marks, np.concatenate(at).astype(np.int32)), lists(marks, np.concatenate(keys).view(np.int64))],
                ["id", "lines", "numbers", "at", "keys"])


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal lines around each matching fingerprint of a document and an earlier place."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            own, other, done = row["lines"], row["other_lines"], set()
            for m in sorted(row["matches"], key=lambda m: m["at"]):
                a, b = m["at"], m["other_at"]
                if (a, a - b) in done:
                    continue
                first, last = a, a + 1
                while first and first - a + b and own[first - 1] == other[first - 1 - a + b]:
                    first -= 1
                while last < len(own) and last - a + b < len(other) and own[last] == other[last - a + b]:
                    last += 1
                done.update((i, a - b) for i in range(first, last))
                found.append((row["id"], row["numbers"][first], row["numbers"][last - 1], last - first,
                              row["other"], row["other_numbers"][first - a + b]))
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(list(zip(*found)) or [[]] * 6, kinds)],
                                         ["id", "first_line", "last_line", "n_lines", "earlier_id", "earlier_line"])


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of lines to delete: ``id``, ``first_line``, ``last_line`` (counted from 0), ``n_lines`` with words,
    and where the run stood before, ``earlier_id`` and ``earlier_line``."""
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    lines = written(texts.mapInArrow(
        _read_lines, "id long, lines array<long>, numbers array<int>, at array<int>, keys array<long>"), "lines")
    marks = lines.select("id", F.explode(F.arrays_zip("keys", "at")).alias("m")).select("id", "m.keys", "m.at").distinct()
    first = written(marks.groupBy("keys").agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("keys", F.col("first.id").alias("other"), F.col("first.at").alias("other_at")),
                    "first-marks")
    matches = written(marks.join(first, "keys").where("id <> other or at <> other_at").groupBy("id", "other")
                      .agg(F.collect_list(F.struct("at", "other_at")).alias("matches")), "matches")
    lines = lines.select("id", "lines", "numbers").dropDuplicates(["id"])
    earlier = written(lines.join(matches.select(F.col("other").alias("id")).distinct(), "id", "left_semi").select(
        F.col("id").alias("other"), F.col("lines").alias("other_lines"), F.col("numbers").alias("other_numbers")), "earlier")
    return matches.join(lines, "id").join(earlier, "other").mapInArrow(
        _extend, "id long, first_line int, last_line int, n_lines int, earlier_id long, earlier_line int")


def delete_repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated runs; a document of which no word is left is dropped."""
    key, cut = column_names(docs, "key", "cut")
    runs = written(repeated_runs(docs, doc_id, text).groupBy(F.col("id").alias(key))
                   .agg(F.collect_set(F.struct("first_line", "last_line")).alias(cut)), "line-runs")
    joined = docs.join(bounded_broadcast(runs), F.col(doc_id).cast("long") == F.col(key), "left")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.exists(
        cut, lambda r: (r["first_line"] <= i) & (r["last_line"] >= i))), "\n")
    return (joined.withColumn(text, F.when(F.col(cut).isNull(), F.col(text)).otherwise(left))
            .where(F.col(cut).isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns))
