"""Digests of tables against plain hashing and counting."""

import hashlib
from collections import Counter

from aidlens.functions import digests as D
from aidlens.operators.monitor import reconcile
from aidlens.operators.quality import dataset_fingerprint

ROWS = [(2020, "a", 1), (2020, "a", 1), (2020, None, 2), (2021, "", 3), (2021, "b", None), (2023, "c", 4)]


def plain_hash(row):
    return hashlib.sha256("\x1f".join("\0" if v is None else str(v) for v in row).encode()).hexdigest()


def test_fingerprint_is_the_hash_of_all_sorted_row_hashes(spark):
    rows = ROWS + [(2022, str(i), i) for i in range(500)]
    table = spark.createDataFrame(rows, "anio int, v string, n long")
    for part in (table.repartition(7), table.coalesce(1)):
        found = {r.anio: (r.rows, r.fingerprint) for r in dataset_fingerprint({"t": part}).collect()}
        years = {y: sorted(plain_hash(r) for r in rows if r[0] == y) for y in {r[0] for r in rows}}
        assert found == {y: (len(h), hashlib.sha256("\n".join(h).encode()).hexdigest()) for y, h in years.items()}
    assert dataset_fingerprint({"t": table.limit(0)}).count() == 0


def test_surplus_rows_by_year(spark):
    after = [(2020, "a", 1), (2020, None, 2), (2020, None, 2), (2021, "b", None), (2021, "", 3), (2022, "new", 5), (2022, "new", 5)]
    before, after_ = (spark.createDataFrame(r, "anio int, v string, n long") for r in (ROWS, after))
    added, removed = Counter(after) - Counter(ROWS), Counter(ROWS) - Counter(after)
    years = {r[0] for r in [*added, *removed]}
    count = lambda rows, y: sum(n for r, n in rows.items() if r[0] == y)
    assert {tuple(r) for r in D.surplus_rows(before, after_, ["anio"]).collect()} == {(y, count(added, y), count(removed, y)) for y in years}
    assert D.differing_parts(D.hashed(before, "anio"), D.hashed(before.repartition(5), "anio"), ["anio"]).count() == 0
    sides = Counter(r.side for r in reconcile(before, after_).collect())
    assert sides == {"only_stored": sum(removed.values()), "only_generated": sum(added.values())}
