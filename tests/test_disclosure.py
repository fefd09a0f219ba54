"""Disclosure risk and version switches against plain counting."""

import random
from collections import defaultdict
from itertools import combinations

from aidlens.operators import evaluate as E
from aidlens.operators.disclosure import reidentification_risk


def test_risk_of_every_attribute_set(spark):
    rng = random.Random(4)
    rows = [(2020 + i % 2, rng.choice([1, 2, None]), rng.choice("ab"), rng.choice([None, "x", "y", "z", "w"]), rng.randint(0, 1)) for i in range(60)]
    names = ["age", "sex", "town"]
    table = spark.createDataFrame(rows, "year int, age int, sex string, town string, label int")
    expected = set()
    for year in (2020, 2021):
        for known in (c for n in (1, 2, 3) for c in combinations(range(3), n)):
            groups = defaultdict(list)
            for r in rows:
                if r[0] == year:
                    groups[tuple(r[1 + i] for i in known)].append(r[4])
            sizes = [len(g) for g in groups.values()]
            expected.add((year, ",".join(names[i] for i in known), sum(sizes), len(sizes), min(sizes), sizes.count(1),
                          sum(len(g) for g in groups.values() if len(set(g)) == 1)))
    assert {tuple(r) for r in reidentification_risk(table, "year", names, "label").collect()} == expected


def test_version_switch(spark):
    scores = [("a", 1, "p", 0.1), ("b", 1, "p", 0.5), ("a", 1, "q", 0.9), ("b", 1, "q", 0.2), ("a", 1, "r", 0.5), ("b", 1, "s", 0.5),
              ("b", 1, "t", float("nan")), ("a", 1, "t", 0.42), ("a", 1, "u", 0.6), ("b", 1, "u", 1.5), ("a", 2, "p", 0.5)]
    labels = [(1, "p", 1), (1, "q", 1), (1, "r", 0)]
    found = E.version_switch(spark.createDataFrame(scores, "model_version string, anio int, mrun string, probability double"),
                             spark.createDataFrame(labels, "anio int, mrun string, label int"), 0.42).collect()
    assert len(found) == 1
    r = found[0].asDict()
    assert (round(r.pop("mean_change"), 9), round(r.pop("mean_abs_change"), 9)) == (-0.15, 0.55)
    assert tuple(r.values()) == (1, "a", "b", 2, 3, 1, 1, 1, 2, 1, 1)
