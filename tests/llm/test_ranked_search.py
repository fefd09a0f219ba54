"""Ranked search against a score of every document, on made-up texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from aidlens.llm import ranked_search as R

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERMS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def every_score(docs, queries, k):
    """The k best documents for each query by scoring all of them."""
    held = [(i, c, sum(c.values())) for i, c in ((i, terms(t)) for i, t in docs if i is not None) if c]
    n, length = len(held), sum(x[2] for x in held)
    with_term = Counter(t for _, c, _ in held for t in c)
    found = []
    for q, text in queries:
        asked = terms(text)
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * with_term[t] + 1))) for t in asked}
        scores = sorted((-sum(times * weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * size * n // length)))
                              for t, times in asked.items() if t in c), i) for i, c, size in held)
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate((x for x in scores[:k] if x[0] < 0), 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(11)
    words = ["ka", "LO", "mi-ne", "ru2", "sé", "Été", "to_vu", "\x7fba", "naïve", "ж", "x", "y", "z"]
    made = [" ".join(rng.choice(words, rng.integers(1, 40))) for _ in range(150)]
    return [*enumerate(made), *enumerate(made[:30], 1000), (5, made[5]), (2000, None), (2001, ""), (2002, "-- !"),
            (2003, "ka " * 3000), (None, "ka lo")]


QUERIES = [(1, "ka ka LO ж"), (2, "unheard"), (3, None), (4, "x y z été TO vu"), (4, "sé"), (5, "")]


@pytest.mark.parametrize("piece, block", [(R.PIECE_TERMS, R.BLOCK_TERMS), (60, 3)])
def test_best_documents_are_those_of_a_full_scan(spark, texts, monkeypatch, piece, block):
    monkeypatch.setattr(R, "PIECE_TERMS", piece)  # small pieces and blocks must not change the result
    monkeypatch.setattr(R, "BLOCK_TERMS", block)
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in texts], "doc_id long, text string, ids string, m int").repartition(3)
    queries = spark.createDataFrame(QUERIES, "query_id long, text string")
    index = R.build_index(docs)
    assert sorted(map(tuple, R.search(index, queries, 7).collect())) == every_score(texts, QUERIES, 7)


def test_nothing_to_search(spark, texts):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame(QUERIES, "query_id long, text string")
    assert R.search(R.build_index(docs), queries).count() == 0
    some = R.build_index(spark.createDataFrame(texts[:9], "doc_id long, text string"))
    assert R.search(some, queries.limit(0)).count() == 0
