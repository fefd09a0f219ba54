"""Cross-entropy difference: how much more a document resembles a target corpus than all documents.

Two word-bigram models with one vocabulary and one smoothing are counted, one over the target documents
and one over all of them.  A document's score is the mean difference of the two models' losses per token.

Every word and every pair of neighbouring words counts, however rare, so the models grow with the corpus
and no machine holds one as a whole.  Documents are put into blocks.  A block asks for the counts of its
distinct words and pairs: each range of their hashes is added up in one place, which answers every block
that asked, and the block then scores its documents.  A frequent word is asked for once by each block, so
no range is much larger than the others.

Null and empty texts have no tokens and null losses.  Without target documents both models are the
background, so every difference is 0.  Repeated rows are counted and scored alike.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.functions.plan import bounded_broadcast
from aidlens.llm.common import column_names, written
from aidlens.llm.hashing import chunks, mix, word_hashes

PAIR_WEIGHT = 0.7  # of the pair's own probability against that of the word alone
BLOCK_BYTES = 4 << 20  # of text; the larger a block, the fewer words and pairs are asked for twice
RANGE_BYTES = 6 << 20  # of text for each range of hashes, about a million words


def packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def to_planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones and so on, up to the last that isn't always 0.

    Sorted or small values compress well so.  The number of planes comes first."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    used = max(1, (int(values.max()).bit_length() + 7) // 8)
    return bytes([used]) + planes[:used].tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], np.dtype(kind).itemsize), np.uint8)
    values[:, :data[0]] = planes.T
    return values.view(kind).ravel()


def word_and_pair_keys(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys, the place in them of each word and of each pair, the second words of the pairs,
    and the bounds of each text's words.  Keys of words are even, those of pairs odd."""
    parts = [word_hashes(texts.slice(start, stop - start)) for start, stop in chunks(texts)]
    word = np.concatenate([np.zeros(0, np.uint64), *[p[0] for p in parts]])
    bounds = np.cumsum(np.concatenate([[0], *[np.diff(p[1]) for p in parts]])).astype(np.int64)
    inside = np.ones(len(word) + 1, bool)
    inside[bounds] = False
    second = np.flatnonzero(inside[:-1])
    pair = mix(word[second - 1] * np.uint64(3) + word[second])
    keys, at = np.unique(np.concatenate([word & ~np.uint64(1), pair | np.uint64(1)]), return_inverse=True)
    return keys, at[:len(word)], at[len(word):], second, bounds


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunks(batch.column("text"), BLOCK_BYTES):
            rows = batch.slice(start, stop - start)
            size = pc.sum(pc.binary_length(rows.column("text"))).as_py() or 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().int >> 65], pa.int64()), pa.array([size], pa.int64()),
                 pa.array([packed(rows)], pa.binary())], ["block", "size", "docs"])


def _add_up(asked: pa.Table) -> pa.Table:
    """Answer each block's keys of one range with their counts in all blocks."""
    keys = [from_planes(k, np.uint64) for k in asked["keys"].to_pylist()]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    is_word = distinct & np.uint64(1) == 0
    first = lambda x: pa.array([int(x)] + [0] * (len(keys) - 1), pa.int64())  # so that sums over all rows are right
    counts, sums = [], []
    for name in ("n", "target"):
        own = np.concatenate([from_planes(x, np.int32) for x in asked[name].to_pylist()])
        total = np.bincount(at, own, len(distinct)).astype(np.int64)
        counts.append(pa.array([to_planes(x) for x in np.split(total[at], ends)], pa.binary()))
        sums.append(first(total[is_word].sum()))
    return pa.Table.from_arrays([asked["block"], asked["range"], *counts, first(is_word.sum()), *sums],
                                ["block", "range", "n", "target", "words", "tokens", "target_tokens"])


def key_counts(blocks: DataFrame) -> DataFrame:
    """For each block and range of keys, the counts of the block's keys in all documents and in the target."""
    ranges = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // RANGE_BYTES

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs in zip(batch.column("block").to_pylist(), batch.column("docs")):
                rows = pa.ipc.open_stream(docs.as_buffer()).read_next_batch()
                keys, word_at, pair_at, second, bounds = word_and_pair_keys(rows.column("text"))
                target = np.repeat(np.asarray(rows.column("target").to_pylist(), bool), np.diff(bounds))
                at = np.concatenate([word_at, pair_at])
                n, wanted = [np.bincount(at, w, len(keys)).astype(np.int32)
                             for w in (None, np.concatenate([target, target[second]]))]
                place = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                own, starts = np.unique(place, return_index=True)
                cut = lambda x: pa.array([to_planes(part) for part in np.split(x, starts[1:])[:len(own)]], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(own), pa.int64()), pa.array(own.astype(np.int32)), cut(keys), cut(n), cut(wanted)],
                    ["block", "range", "keys", "n", "target"])

    asked = blocks.select("block", "docs").mapInArrow(ask, "block long, range int, keys binary, n binary, target binary")
    return asked.groupBy("range").applyInArrow(
        _add_up, "block long, range int, n binary, target binary, words long, tokens long, target_tokens long")


def score_documents(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, mean ``target_loss`` and ``background_loss`` per token, and their ``difference``.

    ``target`` has the ids of the target documents; the lower the difference, the closer a document is to them."""
    docs = docs.select(doc_id, text)
    (wanted,) = column_names(docs, "wanted")
    ids = bounded_broadcast(target.select(F.col(doc_id).alias(wanted)).distinct())
    marked = docs.join(ids, F.col(doc_id) == F.col(wanted), "left").select(
        F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(wanted).isNotNull().alias("target"))
    blocks = written(marked.mapInArrow(_to_blocks, "block long, size long, docs binary"), "blocks")
    counts = written(key_counts(blocks), "key-counts")
    sums = counts.agg(F.sum("words"), F.sum("tokens"), F.sum("target_tokens")).first()
    words, *tokens = [x or 0 for x in sums]
    models = ["n", "target" if tokens[1] else "n"]  # no target: both models are the background
    total = np.array([tokens[0], tokens[1] or tokens[0]]) + words + 1  # one for words never seen

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed_docs, answers in zip(batch.column("docs"), batch.column("answers")):
                rows = pa.ipc.open_stream(packed_docs.as_buffer()).read_next_batch()
                _, word_at, pair_at, second, bounds = word_and_pair_keys(rows.column("text"))
                answers = sorted(answers.as_py() or [], key=lambda a: a["range"])
                n = np.diff(bounds)
                means = []
                for model, size in zip(models, total):
                    count = np.concatenate([np.zeros(0, np.int64), *[from_planes(a[model], np.int64) for a in answers]])
                    word = count[word_at]
                    chance = (word + 1) / size
                    chance[second] = (PAIR_WEIGHT * count[pair_at] / np.maximum(1, word[second - 1])
                                      + (1 - PAIR_WEIGHT) * chance[second])
                    loss = np.concatenate([[0], np.cumsum(-np.log(chance))])
                    means.append(pa.array((loss[bounds[1:]] - loss[bounds[:-1]]) / np.maximum(n, 1), mask=n == 0))
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(n), means[1], means[0]],
                                                 ["id", "n_tokens", "target_loss", "background_loss"])

    answers = counts.groupBy("block").agg(F.collect_list(F.struct("range", "n", "target")).alias("answers"))
    kind = docs.schema[doc_id].dataType.simpleString()
    scored = blocks.join(answers, "block", "left").select("docs", "answers").mapInArrow(
        score, f"id {kind}, n_tokens long, target_loss double, background_loss double")
    return scored.select(F.col("id").alias(doc_id), "n_tokens", "target_loss", "background_loss",
                         (F.col("target_loss") - F.col("background_loss")).alias("difference"))
