"""Ranked search over whole documents with a length-stratified index.

Documents whose length gives the same normaliser ``m`` form a stratum.  Within a stratum, postings are grouped by
term and by ``tf``, the term's occurrences in a document: the impact of such a group depends on ``m`` and ``tf``
alone and is computed once.  The highest ``tf`` of each term bounds what any document of the stratum can score, so
a search visits strata from the highest bound down and stops when the bound falls below the scores it has.

The index is a table with one row for each stratum, or for each piece of one: strata are split so that no row holds
many more than ``PIECE_TERMS`` words.  Statistics and postings cover all documents.  Queries are answered in blocks
of about ``BLOCK_TERMS`` terms against all rows of the index, so any number of them can be asked.

Terms are runs of characters other than ASCII signs, spaces and controls, with A-Z lower-cased; they are told apart
by 64-bit hashes.  A null, empty or wordless text has no terms, is counted nowhere and never found.  A document
without an id is left out.  Repeated rows are documents of their own and can fill several ranks.  Equal scores are
ranked by ascending id.  An empty table of documents or queries gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from aidlens.llm.common import written
from aidlens.llm.hashing import chunks, mix, span_hashes, word_spans

PIECE_TERMS = 200_000
BLOCK_TERMS = 200_000
NO_TERM = np.ones(256, bool)
NO_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
INDEX = ("m long, ids array<long>, terms array<long>, tfs array<int>, ends array<int>, slots array<int>")
NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Index:
    """Strata with their postings, and how many documents with terms, and terms, there are."""
    strata: DataFrame
    n_docs: int
    n_terms: int


def normaliser(length: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """100 for a document of mean length; three quarters of it grow with the length."""
    return 25 + 75 * length * n_docs // max(1, n_terms)


def impact(tf: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def lengths(docs: DataFrame) -> DataFrame:
    """How many documents have ``length`` terms, and their terms in all.

    Documents of ``PIECE_TERMS`` terms or more are counted together, which bounds the number of rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(0)):
                *_, bounds = word_spans(batch.column(0).slice(start, stop - start), NO_TERM)
                n = np.diff(bounds)
                length, at = np.unique(np.minimum(n, PIECE_TERMS), return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(length), pa.array(np.bincount(at)), pa.array(np.bincount(at, n).astype(np.int64))],
                    ["length", "docs", "terms"])

    return (docs.select("text").mapInArrow(count, "length long, docs long, terms long").where("length > 0")
            .groupBy("length").agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms")))


def _lists(ends: np.ndarray, *values: np.ndarray) -> list[pa.ListArray]:
    return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v)) for v in values]


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Index:
    """Index every document of ``docs``."""
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    found = lengths(docs).toPandas()
    n_docs, n_terms = int(found["docs"].sum()), int(found["terms"].sum())
    in_stratum = found.groupby(normaliser(found["length"].to_numpy(np.int64), n_docs, n_terms))["terms"].sum()
    split = {int(m): math.ceil(terms / PIECE_TERMS) for m, terms in in_stratum.items() if terms > PIECE_TERMS}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column("text")):
                ids = np.asarray(batch.column("id").slice(start, stop - start))
                raw, starts, stops, bounds = word_spans(batch.column("text").slice(start, stop - start), NO_TERM)
                term, length = span_hashes(raw, starts, stops)[0].view(np.int64), np.diff(bounds)
                row = np.repeat(np.arange(len(ids)), length)
                order = np.lexsort((term, row))
                term, row = term[order], row[order]
                first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (row[1:] != row[:-1]))[:len(row)])
                tf = np.diff(np.append(first, len(row))).astype(np.int32)
                m = normaliser(length, n_docs, n_terms)
                pieces = np.array([split.get(x, 1) for x in m.tolist()], np.uint64)
                pieces[length >= PIECE_TERMS] = 2**63  # a piece for each document
                piece = (mix(ids.view(np.uint64)) % pieces).astype(np.int64)
                made = pa.RecordBatch.from_arrays(
                    [pa.array(m), pa.array(piece), pa.array(ids),
                     *_lists(np.searchsorted(row[first], np.arange(len(ids) + 1)), term[first], tf)],
                    ["m", "piece", "id", "terms", "tfs"])
                yield made.filter(pa.array(length > 0))

    def post(stratum: pa.Table) -> pa.Table:
        """One row: postings in order of term, tf and document; ``ends`` are those of each (term, tf)."""
        stratum = stratum.sort_by("id").combine_chunks()
        lists = stratum.column("terms").combine_chunks()
        slot = np.repeat(np.arange(len(stratum), dtype=np.int32), np.asarray(lists.value_lengths()))
        term, tf = np.asarray(lists.flatten()), np.asarray(stratum.column("tfs").combine_chunks().flatten())
        order = np.lexsort((slot, tf, term))
        term, tf, slot = term[order], tf[order], slot[order]
        last = np.flatnonzero(np.append((term[1:] != term[:-1]) | (tf[1:] != tf[:-1]), True))
        whole = lambda values: _lists(np.array([0, len(values)]), values)[0]
        return pa.table([stratum.column("m").slice(0, 1), whole(np.asarray(stratum.column("id"))), whole(term[last]),
                         whole(tf[last]), whole((last + 1).astype(np.int32)), whole(slot)],
                        ["m", "ids", "terms", "tfs", "ends", "slots"])

    terms = docs.mapInArrow(read, "m long, piece long, id long, terms array<long>, tfs array<int>")
    return Index(written(terms.groupBy("m", "piece").applyInArrow(post, INDEX), "search-index"), n_docs, n_terms)


def _values(column: pa.Array, row: int) -> np.ndarray:
    return np.asarray(column[row].values)


@dataclass
class Queries:
    """Terms of a block of queries: ``terms`` in order, and for each (query, term) its place there and its factor."""
    terms: np.ndarray
    query: np.ndarray
    place: np.ndarray
    factor: np.ndarray
    bounds: np.ndarray


def parse(texts: list[str | None]) -> Queries:
    raw, starts, stops, bounds = word_spans(pa.array(texts, pa.string()), NO_TERM)
    term = span_hashes(raw, starts, stops)[0].view(np.int64)
    terms, place = np.unique(term, return_inverse=True)
    pair, times = np.unique(np.repeat(np.arange(len(texts)), np.diff(bounds)) * max(1, len(terms)) + place, return_counts=True)
    query, place = np.divmod(pair, max(1, len(terms)))
    return Queries(terms, query, place, times, np.searchsorted(query, np.arange(len(texts) + 1)))


class Stratum:
    """A row of the index, narrowed to the terms that are asked for."""

    def __init__(self, batch: pa.RecordBatch, row: int, asked: np.ndarray):
        m, (self.ids, term, tf, end, self.slots) = batch.column("m")[row].as_py(), [
            _values(batch.column(c), row) for c in ("ids", "terms", "tfs", "ends", "slots")]
        self.impacts = impact(tf.astype(np.int64), m)
        self.edges = np.append(0, end)
        self.low, self.high = np.searchsorted(term, asked), np.searchsorted(term, asked, "right")
        held = self.high > self.low  # the last group of a term has its highest tf
        self.most = np.where(held, self.impacts[np.maximum(self.high - 1, 0)], 0)

    def scores(self, place: np.ndarray, factor: np.ndarray) -> np.ndarray:
        """The score of every document for the query with these terms."""
        score = np.zeros(len(self.ids), np.int64)
        for low, high, times in zip(self.low[place].tolist(), self.high[place].tolist(), factor.tolist()):
            if high > low:  # a document stands once among a term's postings
                value = np.repeat(self.impacts[low:high] * times, np.diff(self.edges[low:high + 1]))
                score[self.slots[self.edges[low]:self.edges[high]]] += value
        return score


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        likely = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[likely], ids[likely]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def document_counts(index: Index, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of ``terms``."""
    asked = index.strata.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(asked.value), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                term, edges = _values(batch.column(0), row), np.append(0, _values(batch.column(1), row))
                total += edges[np.searchsorted(term, asked.value, "right")] - edges[np.searchsorted(term, asked.value)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "n"])

    counted = (index.strata.select("terms", "ends").mapInArrow(count, "place long, n long").where("n > 0")
               .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    found = np.zeros(len(terms), np.int64)
    found[counted["place"]] = counted["n"]
    return found


def _search_block(index: Index, queries: list[Row], k: int) -> DataFrame:
    spark = index.strata.sparkSession
    block = parse([q["text"] for q in queries])
    held = document_counts(index, block.terms)
    weight = np.floor(1000 * np.log((2 * index.n_docs + 2) / (2 * held + 1))).astype(np.int64)
    block.factor = block.factor * weight[block.place]
    model = spark.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = model.value
        n = len(block.bounds) - 1
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * n
        for batch in batches:
            strata = [Stratum(batch, row, block.terms) for row in range(len(batch))]
            bounds = np.zeros((len(strata), n), np.int64)
            for row, stratum in enumerate(strata):
                np.add.at(bounds[row], block.query, block.factor * stratum.most[block.place])
            for q in range(n):
                mine = slice(block.bounds[q], block.bounds[q + 1])
                for row in np.argsort(-bounds[:, q], kind="stable"):
                    scores, ids = best[q]
                    least = max(1, scores[-1] if len(scores) == k else 1)
                    if bounds[row, q] < least:
                        break
                    found = strata[row].scores(block.place[mine], block.factor[mine])
                    good = found >= least
                    best[q] = _best(np.append(scores, found[good]), np.append(ids, strata[row].ids[good]), k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(n), [len(s) for s, _ in best])),
             *[pa.array(np.concatenate([np.zeros(0, np.int64), *[b[i] for b in best]])) for i in (0, 1)]],
            ["query", "score", "id"])

    ranked = index.strata.mapInArrow(search, "query long, score long, id long").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)
    names = spark.createDataFrame([(n, q["id"]) for n, q in enumerate(queries)], "query long, query_id long")
    return written(ranked.join(F.broadcast(names), "query").select("query_id", "rank", F.col("id").alias("doc_id"), "score"),
                   "search-results")


def search(index: Index, queries: DataFrame, k: int = 10, query_id: str = "query_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents for each row of ``queries`` with a score above 0: query_id, rank, doc_id, score."""
    spark = index.strata.sparkSession
    found = spark.createDataFrame([], "query_id long, rank int, doc_id long, score long")
    block, size = [], 0
    for query in queries.select(F.col(query_id).cast("long").alias("id"), F.col(text).alias("text")).toLocalIterator():
        block.append(query)
        size += len(query["text"] or "") // 4 + 1
        if size >= BLOCK_TERMS:
            found, block, size = found.unionByName(_search_block(index, block, k)), [], 0
    return found.unionByName(_search_block(index, block, k)) if block else found
