"""Quality of documents by a logistic regression over hashed word n-grams.

A document's features are its single words, word pairs, and runs of one to three word shapes: which kinds of
characters a word has, and whether it repeats one of the two words before it.  Shapes carry over to words never
seen in training.  Each n-gram is hashed to one of ``BUCKETS`` weights, and a feature's value is its share of the
document's n-grams, so texts of any length are comparable and need no dictionary.

Training follows the regularised leader (FTRL-Proximal): one pass after another over labelled documents, with a
learning rate for each weight.  Documents are dealt into blocks of about ``BLOCK_ROWS``, which are trained side by
side; the model is the mean of their weights.  The caller bounds the number of labelled rows.

A null, empty or blank text has no features and gets the score of the intercept alone.  Repeated rows score alike.
Without training rows all scores are 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.llm.common import column_names
from aidlens.llm.hashing import chunks, mix, span_hashes, word_spans

BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS  # the last one is the intercept
BLOCK_ROWS = 4000
PASSES = 8
RATE, SMOOTHING, L1, L2 = 0.5, 0.1, 0.02, 0.1
SCALE = 10.0  # of a feature that makes up a whole text

# Kinds of bytes, as bits: letters, capitals, digits, sentence marks, exclamation marks, other signs.
_KIND = np.full(256, 32, np.uint64)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(97, 123), *range(128, 256)]] = 1
_KIND[65:91] = 2
_KIND[48:58] = 4
_KIND[[ord(c) for c in ".,;:?'\"()-"]] = 8
_KIND[ord("!")] = 16
_REPEATED = np.uint64(64)
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram, and the row that it is from."""
    raw, starts, stops, bounds = word_spans(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    if not len(row):
        return np.zeros(0, np.int64), row
    word = span_hashes(raw, starts, stops)[0]
    shape = np.bitwise_or.reduceat(_KIND[raw], starts)
    for back in (1, 2):
        again = np.flatnonzero((word[back:] == word[:-back]) & (row[back:] == row[:-back])) + back
        shape[again] |= _REPEATED
    found, rows = [], []
    for units, longest in ((word, 2), (shape, 3)):
        total = np.full(len(row), longest, np.uint64)
        for n in range(1, longest + 1):
            total = total[:len(row) - n + 1] + units[n - 1:] * _PLACES[n - 1]
            whole = row[n - 1:] == row[:len(total)]
            found.append(mix(total[whole] + np.uint64(n)) >> np.uint64(64 - BUCKET_BITS))
            rows.append(row[:len(total)][whole])
    return np.concatenate(found).astype(np.int64) % (BUCKETS - 1), np.concatenate(rows)


def _train_block(rows: list[tuple[np.ndarray, np.ndarray, float]]) -> np.ndarray:
    """Weights after ``PASSES`` passes over rows of (buckets, values, label)."""
    pull, seen = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        free = np.abs(pull[at]) - L1 * (seen[at] > 0)
        return -np.sign(pull[at]) * np.maximum(free, 0) / ((SMOOTHING + np.sqrt(seen[at])) / RATE + L2)

    for _ in range(PASSES):
        for at, value, label in rows:
            weight = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(weight @ value, -30, 30))) - label) * value
            step = (np.sqrt(seen[at] + slope**2) - np.sqrt(seen[at])) / RATE
            pull[at] += slope - step * weight
            seen[at] += slope**2
    return weights(slice(None))


def train(labelled: DataFrame, text: str = "text", label: str = "label") -> np.ndarray:
    """Weights learned from ``labelled`` texts; rows without a label of 0 or 1 are left out.

    Rows go to blocks and are ordered by a hash of their text, so that the same rows give the same model."""
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    blocks = max(1, round(rows.count() / BLOCK_ROWS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column("text")):
                part = batch.slice(start, stop - start)
                bucket, row = features(part.column("text"))
                key, count = np.unique(row * BUCKETS + bucket, return_counts=True)
                ends = np.searchsorted(key, np.arange(len(part) + 1) * BUCKETS)
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v.astype(np.int32)))
                         for v in (key % BUCKETS, count)]
                yield pa.RecordBatch.from_arrays([part.column("block"), part.column("place"), part.column("label"), *lists],
                                                 ["block", "place", "label", "buckets", "counts"])

    def fit(block: pa.Table) -> pa.Table:
        made = []
        for r in block.sort_by([("place", "ascending"), ("label", "ascending")]).to_batches():
            for label, at, count in zip(r.column("label").to_pylist(), r.column("buckets"), r.column("counts")):
                count = count.values.to_numpy()
                made.append((np.append(at.values.to_numpy(), BUCKETS - 1),
                             np.append(SCALE * count / max(1, count.sum()), 1.0), label))
        weight = _train_block(made)
        at = np.flatnonzero(weight)
        return pa.table({"bucket": at, "weight": weight[at]})

    place = F.xxhash64("text")
    prepared = rows.select(F.pmod(place, F.lit(blocks)).alias("block"), place.alias("place"), "label", "text").mapInArrow(
        read, "block long, place long, label int, buckets array<int>, counts array<int>")
    learned = (prepared.groupBy("block").applyInArrow(fit, "bucket long, weight double")
               .groupBy("bucket").agg((F.sum("weight") / blocks).alias("weight")).toPandas())
    weight = np.zeros(BUCKETS)
    weight[learned["bucket"]] = learned["weight"]
    return weight


def quality_scores(docs: DataFrame, weights: np.ndarray, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` and ``score``: the probability, by ``weights``, of label 1 for each whole text."""
    model = docs.sparkSession.sparkContext.broadcast(weights)
    (body,) = column_names(docs, "body")
    schema = docs.select(*keep).schema.add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(body)):
                part = batch.slice(start, stop - start)
                bucket, row = features(part.column(body))
                total = np.bincount(row, model.value[bucket], len(part)) * SCALE
                total = total / np.maximum(1, np.bincount(row, minlength=len(part))) + model.value[-1]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], pa.array(1 / (1 + np.exp(-total)))],
                                                 [*keep, "score"])

    return docs.select(*keep, F.col(text).alias(body)).mapInArrow(score, schema)
