"""Repeated passages: units of text that stood before, removed with their original offsets.

A unit is a line or, within a line, a sentence or a part of one.  A sentence is parted where a word's hash
is the least among its neighbours', away from the sentence's ends.  So a passage without an end of its own
falls into equal units whatever surrounds it, except for a few words at its edges.
Units are normalised (case and spacing ignored) and hashed.  Digests are grouped over all documents, the
occurrence with the smallest id and offset stays, and later ones go if they lie in an unbroken run of
repeated units with 20 words or more.  Units of under four words count for half, as they recur by chance.
Short sentences stay, as do single short lines.

Null and empty texts have no units.  A repeated id is one document, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aidlens.llm.common import column_names, written
from aidlens.llm.hashing import chunks, mix, word_hashes, word_spans

MIN_WORDS = 20
SHORT_UNIT = 4
NEIGHBOURS = 3  # on each side of a word after which a sentence is parted


def parted(word: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Marks words after which a sentence is parted, given how many of its words lie up to there and after it.

    Equal words all count as the least, so that one word said over and over is parted everywhere."""
    hashed = mix(word + np.uint64(1))
    least = (before >= SHORT_UNIT) & (after >= SHORT_UNIT)
    for k in range(1, NEIGHBOURS + 1):
        least[:-k] &= hashed[:-k] <= hashed[k:]
        least[k:] &= hashed[k:] <= hashed[:-k]
    return least


def units(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, start and end (in characters), number of words and digest of each unit."""
    raw, starts, stops, bounds = word_spans(texts)
    word, _ = word_hashes(texts)
    breaks = np.concatenate([[0], np.cumsum(raw == 10)])
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    last = np.isin(raw[stops - 1], list(b".!?"))  # of a sentence, a line or a text
    last[:-1] |= (breaks[starts[1:]] > breaks[stops[:-1]]) | (row[1:] != row[:-1])
    last[-1:] = True
    end = np.flatnonzero(last) + 1
    length = np.diff(end, prepend=0)
    after = np.repeat(end, length) - np.arange(len(word)) - 1
    end = np.flatnonzero(last | parted(word, np.repeat(length, length) - after, after)) + 1
    begin = np.concatenate([[0], end[:-1]]).astype(np.int64) if len(end) else end
    order = np.arange(len(word)) - np.repeat(begin, end - begin)
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(word + order.astype(np.uint64)), dtype=np.uint64)])
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    edge = np.concatenate([[0], np.cumsum(np.asarray([len((t or "").encode()) for t in texts.to_pylist()], np.int64))])
    row = row[begin]
    place = lambda at: characters[at] - characters[edge[row]]
    return row, place(starts[begin]), place(stops[end - 1]), end - begin, mix(total[end] - total[begin])


def _read_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunks(batch.column("text")):
            rows = batch.slice(start, stop - start)
            row, begin, end, n_words, digest = units(rows.column("text"))
            first = np.searchsorted(row, row)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(row)), pa.array((np.arange(len(row)) - first).astype(np.int32)),
                 pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(n_words.astype(np.int32)),
                 pa.array(digest.view(np.int64))], ["id", "unit", "start", "end", "n_words", "digest"])


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Passages to remove: ``id``, ``start`` and ``end`` in characters, ``n_words``, and ``earlier_id``, a document
    in which part of it stood before."""
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    found = written(texts.mapInArrow(
        _read_units, "id long, unit int, start int, end int, n_words int, digest long"), "units")
    first = written(found.groupBy("digest").agg(F.min(F.struct("id", "unit")).alias("first"),
                                                F.max(F.struct("id", "unit")).alias("last"))
                    .where("first <> last").select("digest", "first"), "first-units")
    later = found.join(first, "digest").where(F.struct("id", "unit") != F.col("first")).select(
        "id", "unit", "start", "end", "n_words", F.col("first.id").alias("earlier_id")).dropDuplicates(["id", "unit"])
    run = F.col("unit") - F.row_number().over(Window.partitionBy("id").orderBy("unit"))
    return (later.withColumn("run", run).groupBy("id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_words").alias("n_words"),
                 F.min("earlier_id").alias("earlier_id"),
                 F.sum(F.col("n_words") / F.when(F.col("n_words") < SHORT_UNIT, 2).otherwise(1)).alias("counted"))
            .where(F.col("counted") >= min_words).drop("run", "counted"))


def remove_passages(docs: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the given passages; the texts around them are left as they are."""
    key, cut = column_names(docs, "key", "cut")
    spans = passages.groupBy(F.col("id").alias(key)).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(cut))
    joined = docs.join(spans, F.col(doc_id).cast("long") == F.col(key), "left")
    kept = F.transform(cut, lambda c, i: F.substring(
        text, F.when(i > 0, F.get(cut, i - 1)["end"]).otherwise(0) + 1,
        c["start"] - F.when(i > 0, F.get(cut, i - 1)["end"]).otherwise(0)))
    rest = F.substring(text, F.element_at(cut, -1)["end"] + 1, F.length(text))
    return joined.withColumn(text, F.when(F.col(cut).isNull(), F.col(text)).otherwise(
        F.concat(F.array_join(kept, ""), rest))).select(*docs.columns)
