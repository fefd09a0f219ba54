"""The quality classifier on made-up good and bad texts that it wasn't trained on."""

import numpy as np
import pyarrow as pa

from aidlens.llm import quality_classifier as Q

SCHEMA = "doc_id long, text string, label int, body string, score string"


def made_up(n, seed):
    """Prose (label 1) and texts of repeats or signs (label 0), all of words that no two texts share."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(list("abcdefghij"), 7))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.integers(20, 80))]
        bad = i % 4
        text = " ".join(words[:1] * 40 if bad == 1 else [w + "###" for w in words] if bad == 2 else words) + "."
        rows.append((i, text, int(bad not in (1, 2)), "clash", "clash"))
    return rows


def test_held_out_texts_are_told_apart(spark):
    known = [*made_up(400, 1), (900, None, 1, "", ""), (901, "no label", None, "", ""), (902, "odd label", 7, "", "")]
    weights = Q.train(spark.createDataFrame(known, SCHEMA).repartition(3))
    assert (weights == Q.train(spark.createDataFrame(known, SCHEMA).repartition(5))).all()
    new = [*made_up(200, 2), (900, None, 1, "", ""), (901, " ", 1, "", ""), (902, "ab cd " * 50_000, 1, "", "")]
    found = {r.doc_id: r.score for r in Q.quality_scores(spark.createDataFrame(new, SCHEMA), weights, ["doc_id"]).collect()}
    assert len(found) == len(new) and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] > 0.5) == bool(label) for i, _, label, *_ in new[:200])
    assert found[900] == found[901]


def test_nothing_to_learn_from(spark):
    weights = Q.train(spark.createDataFrame([], SCHEMA))
    docs = spark.createDataFrame([(1, "some text", 1, "", "")], SCHEMA)
    assert [r.score for r in Q.quality_scores(docs, weights, ["doc_id"]).collect()] == [0.5]
    assert Q.quality_scores(docs.limit(0), weights, ["doc_id"]).count() == 0


def test_ngrams_stay_within_their_text():
    together, row = Q.features(pa.array(["a b c", None, "d", "a b c"]))
    alone, _ = Q.features(pa.array(["a b c"]))
    assert sorted(together[row == 0]) == sorted(together[row == 3]) == sorted(alone)
    assert np.bincount(row).tolist() == [11, 0, 2, 11]
