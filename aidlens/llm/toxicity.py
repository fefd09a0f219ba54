"""Toxicity scores that see through disguised spelling.

Three steps, each over all data:

1. A character model (letter trigrams) is counted over all documents.
2. Tokens that may hide a word (digits or signs among letters, letters spaced out or drawn out) become a
   lattice of possible letters, whose likeliest path under the character model is added to the text.
3. From labelled documents comes the share of toxic ones among those with a given word or word beginning.
   Beginnings count because endings vary.  A document's evidence is the share of its most telling word.
4. How evidence turns into a probability is learned from the same documents in two halves, each judged by
   the words of the other, since words that only seem telling don't hold up there.

Only labelled rows that the caller passes for training are learned from.  A null or empty text has the
evidence of the prior share.  Repeated rows score alike; without toxic labels all scores are 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.llm.common import column_names, written
from aidlens.llm.hashing import chunks, span_hashes, word_spans

# Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t", "*": "aeiou"}
_SIGN = "[01345789@$!|+*]"
# Tokens with signs between letters or before them or with a letter drawn out, and letters spaced out.
DISGUISED = re.compile(
    rf"(?<!\S)(?=\S*[a-z])\S{{0,20}}?(?:[a-z]{_SIGN}{{1,3}}(?=[a-z])|(?<!\S){_SIGN}{{1,3}}(?=[a-z][a-z])|([a-z])\1\1)\S{{0,20}}(?!\S)"
    r"|(?<![^\W_])(?:[a-z][ .\-_]){3,20}[a-z](?![^\W_])")
LETTERS = "abcdefghijklmnopqrstuvwxyz"
BEGINNINGS = (4, 5, 6, 8)  # bytes
PRIOR_DOCUMENTS = 2.0
NO_LETTER = np.ones(256, bool)
NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_CODE = np.zeros(256, np.int64)
_CODE[65:91] = _CODE[97:123] = np.arange(1, 27)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of letter trigrams by code; code 0 is whatever is not a letter from a to z."""
    raw, *_ = word_spans(texts)
    code = _CODE[np.concatenate([np.zeros(2, np.uint8), raw, np.zeros(1, np.uint8)])]
    return np.bincount((code[:-2] * 27 + code[1:-1]) * 27 + code[2:], minlength=27**3)


class Decoder:
    """Finds the likeliest letters behind a disguised word."""

    def __init__(self, counts: np.ndarray):
        table = counts.reshape(27, 27, 27) + 0.1
        self.log = np.log(table / table.sum(axis=2, keepdims=True)).tolist()
        self.decode = lru_cache(100_000)(self._decode)

    def _decode(self, token: str) -> str:
        """Viterbi over states (last two letters); a sign may also stand for itself and end a word."""
        if re.fullmatch(r"(?:.[ .\-_])+.", token):
            token = token[::2]
        best = {(0, 0): (0.0, "")}
        for run in re.finditer(r"(.)\1*", token):
            char, n = run[1], len(run[0])
            letters = char if char in LETTERS else STANDS_FOR.get(char, "")
            ways = [(c * k, -0.5 * (char not in LETTERS)) for c in letters for k in {1, min(n, 2)}]
            if char not in LETTERS:
                ways.append((" ", -5.0))
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in best.items():
                for way, cost in ways:
                    x, y, total = a, b, score + cost
                    for c in way:
                        z = LETTERS.find(c) + 1
                        total += self.log[x][y][z]
                        x, y = y, z
                    if (x, y) not in after or total > after[x, y][0]:
                        after[x, y] = total, text + way
            best = after
        return max((score + self.log[a][b][0], text) for (a, b), (score, text) in best.items())[1]

    def restored(self, text: str) -> str:
        """The text followed by the words found behind its disguised tokens."""
        found = {self.decode(m[0]) for m in DISGUISED.finditer(text.lower())}
        return " ".join([text, *sorted(found)]) if found else text


def evidence(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the row that each is from."""
    raw, starts, stops, bounds = word_spans(pa.array(texts, pa.string()), NO_LETTER)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    values, rows = span_hashes(raw, starts, stops), [row]
    for n in BEGINNINGS:
        longer = stops - starts > n
        values += span_hashes(raw, starts[longer], starts[longer] + n)
        rows.append(row[longer])
    return np.concatenate(values), np.concatenate(rows)


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Letter trigram counts over all documents: 27 ** 3 numbers, whatever the input."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for batch in batches:
            for start, stop in chunks(batch.column(0)):
                total += trigram_counts(batch.column(0).slice(start, stop - start))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(27**3)), pa.array(total)], ["code", "n"])

    rows = docs.select(text).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(27**3)
    for r in rows:
        counts[r["code"]] = r["n"]
    return counts


@dataclass(frozen=True)
class Telling:
    """Telling words by hash, in order, with the toxic share of documents that have them."""
    words: np.ndarray
    shares: np.ndarray
    prior: float

    def strongest(self, texts: list[str]) -> np.ndarray:
        """The share of the most telling word of each text."""
        best = np.full(len(texts), self.prior)
        if len(self.words):
            value, row = evidence(texts)
            value = value >> np.uint64(20)
            seen = np.flatnonzero(self.first_look[value >> np.uint64(24)])
            value, row = value[seen], row[seen]
            at = np.minimum(np.searchsorted(self.words, value), len(self.words) - 1)
            found = self.words[at] == value
            np.maximum.at(best, row[found], self.shares[at[found]])
        return best

    @cached_property
    def first_look(self) -> np.ndarray:
        """Which leading bits occur; spares most words the search."""
        likely = np.zeros(2**20, bool)
        likely[self.words >> np.uint64(24)] = True
        return likely


def telling_words(labelled: DataFrame, letters: np.ndarray) -> tuple[Telling, Telling, Telling]:
    """Telling words of all ``labelled`` documents (text, toxic, half), and of those in half 0 and half 1.

    A word must be in every 500th toxic document at least, so there are never more telling words than 500
    times the number of words and beginnings in a mean toxic document."""
    sums = ["toxic_0", "n_0", "toxic_1", "n_1"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(letters)
        for batch in batches:
            toxic, half = (np.asarray(batch.column(c).to_pylist(), np.int64) for c in ("toxic", "half"))
            for start, stop in chunks(batch.column("text")):
                part = batch.column("text").slice(start, stop - start).to_pylist()
                value, row = evidence([decoder.restored(t or "") for t in part])
                # The low 20 bits hold the row; a batch has fewer rows than that.
                value = np.unique(value & ~np.uint64(0xFFFFF) | row.astype(np.uint64))
                row = (value & np.uint64(0xFFFFF)).astype(np.int64) + start
                word, at = np.unique(value >> np.uint64(20), return_inverse=True)
                found = [np.bincount(at, weights, len(word)).astype(np.int64) for h in (0, 1)
                         for weights in ((half[row] == h) * toxic[row], half[row] == h)]
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), *map(pa.array, found)], ["word", *sums])

    total = labelled.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    toxic, prior = total["toxic"] or 0, (total["toxic"] or 0) / max(1, total["n"])
    words = (labelled.mapInArrow(count, "word long, " + ", ".join(f"{c} long" for c in sums)).groupBy("word")
             .agg(*[F.sum(c).alias(c) for c in sums])
             .where((F.col("toxic_0") + F.col("toxic_1") >= max(2, toxic / 500))
                    & (F.col("toxic_0") + F.col("toxic_1") > prior * (F.col("n_0") + F.col("n_1"))))
             .toPandas().sort_values("word"))
    share = lambda t, n: (t + PRIOR_DOCUMENTS * prior) / (n + PRIOR_DOCUMENTS)
    made = [share(words.toxic_0 + words.toxic_1, words.n_0 + words.n_1), share(words.toxic_0, words.n_0),
            share(words.toxic_1, words.n_1)]
    return tuple(Telling(words["word"].to_numpy(np.uint64), x.to_numpy(float), prior) for x in made)


def log_odds(share: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(share, 1e-6) / np.maximum(1 - share, 1e-6))


def calibrated(labelled: DataFrame, letters: np.ndarray, halves: tuple[Telling, Telling]) -> tuple[float, float]:
    """Slope and offset of a logistic curve from evidence to the probability of a toxic label."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(letters)
        for batch in batches:
            half = np.asarray(batch.column("half").to_pylist(), np.int64)
            for start, stop in chunks(batch.column("text")):
                texts = [decoder.restored(t or "") for t in batch.column("text").slice(start, stop - start).to_pylist()]
                found = np.where(half[start:stop] == 0, halves[1].strongest(texts), halves[0].strongest(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.round(log_odds(found) * 20).astype(np.int32)),
                     batch.column("toxic").slice(start, stop - start)], ["step", "toxic"])

    rows = (labelled.select("text", "toxic", "half").mapInArrow(judge, "step int, toxic int")
            .groupBy("step").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).toPandas())
    x = np.stack([rows["step"] / 20, np.ones(len(rows))])
    line = np.zeros(2)
    for _ in range(50):  # Newton's method on at most 600 steps; the ridge keeps separable data finite
        p = 1 / (1 + np.exp(-line @ x))
        slope = x @ (rows["toxic"] - rows["n"] * p).to_numpy() - 0.01 * line
        line = line + np.clip(np.linalg.solve((x * (rows["n"] * p * (1 - p)).to_numpy()) @ x.T + 0.01 * np.eye(2), slope), -2, 2)
    return float(line[0]), float(line[1])


def toxicity_scores(docs: DataFrame, labelled: DataFrame, keep: list[str], text: str = "text", label: str = "toxic") -> DataFrame:
    """``keep`` columns of ``docs`` and ``score``, between 0 and 1, for each whole text."""
    letters = letter_model(docs, text)
    labelled = written(labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"),
                                       F.pmod(F.xxhash64(text), F.lit(2)).cast("int").alias("half"))
                       .where("toxic is not null"), "labelled")
    telling, *halves = telling_words(labelled, letters)
    line = calibrated(labelled, letters, tuple(halves)) if telling.prior else None
    model = docs.sparkSession.sparkContext.broadcast((letters, telling, line))
    schema = docs.select(*keep).schema.add("score", "double")
    (body,) = column_names(docs, "body")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, telling, line = model.value
        decoder = Decoder(letters)
        for batch in batches:
            for start, stop in chunks(batch.column(body)):
                rows = batch.slice(start, stop - start)
                found = telling.strongest([decoder.restored(t or "") for t in rows.column(body).to_pylist()])
                value = 1 / (1 + np.exp(-line[0] * log_odds(found) - line[1])) if line else np.zeros(len(found))
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in keep], pa.array(value)], [*keep, "score"])

    return docs.select(*keep, F.col(text).alias(body)).mapInArrow(score, schema)
