"""Near-duplicate documents: MinHash banding, exact confirmation and connected components.

A document's set holds its distinct runs of five words (the whole text if shorter).  Documents with equal
sets form one class, whose smallest id stands for it from then on.  Up to 192 universal hash minima are
dealt into bands, as long as two sets of the least similarity wanted still get into a common bucket in all
but one of some million cases: 32 bands of 6 for 85 %, 38 of 5 for 80 %.

A bucket may hold any number of sets, so its members aren't paired with each other but with one hub, the
member with the most company in all of its buckets.  What else links two members x and y shows in how
they differ from the hub h: the difference of x and y is the difference of those two differences.  If x
and y are similar but not both linked to h, then each has an element of the other's difference among the
first few of its own.  Those elements are the keys of a second set of smaller buckets, whose hubs are the
members nearest to h.  What is left are members that could be similar though neither hub links their groups.
All pairs of them that have rare elements in common are compared, so no link that joins two groups is lost.

Null, empty and blank texts have an empty set and are linked with nothing.  Repeated rows are one class.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.functions.plan import bounded_broadcast
from aidlens.llm.common import column_names, written
from aidlens.llm.components import connected_components
from aidlens.llm.hashing import mix, shingle_sets

MINIMA = 192
MISSED = 3e-7  # share of pairs with the least similarity that may have no bucket in common
BROADCAST_ELEMENTS = 8_000_000  # 64 MB
_random = np.random.default_rng(20240607)
_FACTOR = _random.integers(0, 2**31, (1, MINIMA), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 2**32, (1, MINIMA), dtype=np.uint32)
_PLACE = _random.integers(0, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def banding(percent: int) -> tuple[int, int]:
    """The number of bands and their length for sets that agree by ``percent`` or more."""
    fitting = [n for n in range(1, MINIMA + 1) if (1 - (percent / 100) ** n) ** (MINIMA // n) <= MISSED]
    if not fitting:
        raise ValueError(f"{MINIMA} minima can't find sets that agree by {percent} % only")
    return MINIMA // fitting[-1], fitting[-1]


def minima(shingles: np.ndarray, count: int = MINIMA) -> np.ndarray:
    """The least value of each of the first ``count`` universal hash functions over a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    factor, shift = _FACTOR[:, :count], _SHIFT[:, :count]
    least = np.full(count, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 512):  # keeps the products in the CPU's cache
        np.minimum(least, (short[start:start + 512] * factor + shift).min(axis=0), out=least)
    return least


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key for each band of minima."""
    placed = minima(shingles, bands * rows) * _PLACE[:bands * rows]
    return mix(placed.reshape(bands, rows).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    n_bands, rows = banding(percent)
    for batch in batches:
        size, first, second, keys = [], [], [], []
        for own in shingle_sets(batch.column("text")):
            size.append(len(own))
            first.append(int(own.sum(dtype=np.uint64).view(np.int64)))
            second.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)))
            keys.append(band_keys(own, n_bands, rows) if len(own) else np.zeros(n_bands, np.int64))
        bands = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * n_bands,
                                         np.concatenate([np.zeros(0, np.int64), *keys]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(size, pa.int64()), pa.array(first, pa.int64()),
                                          pa.array(second, pa.int64()), bands], ["id", "size", "first", "second", "bands"])


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Confirm each pair on full sets; if others share its bucket, add the keys of the next buckets."""
    hub, hub_set = None, np.zeros(0, np.uint64)
    for batch in batches:
        linked, apart, keys = [], [], []
        hubs = batch.column("hub").to_pylist()
        more = batch.column("more").to_pylist()
        for i, own in enumerate(shingle_sets(batch.column("text"))):
            if hubs[i] != hub:
                hub, hub_set = hubs[i], next(shingle_sets(batch.column("hub_text").slice(i, 1)))
            added = np.setdiff1d(own, hub_set, assume_unique=True)
            common = len(own) - len(added)
            union = len(hub_set) + len(added)
            linked.append(100 * common >= percent * union)
            apart.append(union - common)
            if not more[i]:
                keys.append(np.zeros(0, np.int64))
                continue
            # A set similar to this one differs from it in at most ``slack`` elements.
            slack = (100 - percent) * len(own) // percent
            if linked[-1]:  # then the other set isn't linked to the hub and differs more from it
                slack = (slack + apart[-1] - (100 - percent) * len(hub_set) // 100) // 2
            removed = np.setdiff1d(hub_set, own, assume_unique=True)
            keys.append(np.concatenate([added, removed])[:max(0, slack + 1)].view(np.int64))
        ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("hub"), pa.array(linked, pa.bool_()), pa.array(apart, pa.int64()),
             pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *keys]))],
            ["id", "hub", "linked", "apart", "keys"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [own.view(np.int64) for own in shingle_sets(batch.column("text"))]
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *sets]))], ["id", "shingles"])


def _hub_pairs(members: DataFrame) -> DataFrame:
    """``id``, ``hub`` and ``more`` for members (key, id, rank) of buckets: the hub has the highest rank."""
    buckets = written(members.groupBy("key").agg(F.max(F.struct("rank", "id")).alias("hub"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("key", "hub.id", "n").withColumnRenamed("id", "hub"), "buckets")
    return (members.join(buckets, "key").where("id <> hub").groupBy("id", "hub")
            .agg(F.max(F.col("n") > 2).alias("more")))


def _rare_links(left: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """All links (a, b) between members (id, component) of different components.

    Similar sets have one of their rarest elements in common, if each gives as many as it may lack in the other and one more."""
    text = texts.join(bounded_broadcast(left.select("id")), "id", "left_semi").dropDuplicates(["id"])
    sets = written(text.select("id", "text").mapInArrow(_shingles, "id long, shingles array<long>"), "shingles")
    every = sets.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("element"))
    shared = every.groupBy("element").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rarest = every.join(shared, "element").groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("n", "element"))).alias("shared"))
    # The elements that no other set has are the rarest and link nothing.
    wanted = F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1 - (F.col("size") - F.size("shared"))
    keys = written(rarest.select("id", "size", F.explode(F.slice("shared", 1, F.greatest(wanted, F.lit(0)))).alias("_e"))
                   .select("id", "size", "_e.element").join(left, "id"), "keys")
    one, other = (keys.select("element", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "size", "component")]) for side in "ab")
    pairs = written(one.join(other, "element").where("id_a < id_b and component_a <> component_b")
                    .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
                    .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct(), "pairs")
    few = (sets.agg(F.sum(F.size("shingles"))).first()[0] or 0) <= BROADCAST_ELEMENTS
    sets_a, sets_b = (sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    both = pairs.join(F.broadcast(sets_a) if few else sets_a, "a").join(F.broadcast(sets_b) if few else sets_b, "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _compared(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    needed = written(pairs.select("id").union(pairs.select("hub")).distinct(), "needed")
    text = written(texts.join(bounded_broadcast(needed), "id", "left_semi").dropDuplicates(["id"]), "texts")
    # Pairs with one hub stay together, yet a hub with many of them is shared out among tasks.
    spread = pairs.repartitionByRange(pairs.sparkSession.sparkContext.defaultParallelism, "hub", "id").sortWithinPartitions("hub")
    both = (spread.join(text, "id")
            .join(text.select(F.col("id").alias("hub"), F.col("text").alias("hub_text")), "hub"))
    return written(both.select("id", "hub", "more", "text", "hub_text").mapInArrow(
        partial(_compare, percent=percent), "id long, hub long, linked boolean, apart long, keys array<long>"), "compared")


def _links(compared: DataFrame) -> DataFrame:
    return compared.where("linked").select(F.col("id").alias("a"), F.col("hub").alias("b"))


def _finer(compared: DataFrame) -> DataFrame:
    return compared.select("id", "linked", (-F.col("apart")).alias("rank"), F.explode("keys").alias("element"), "hub").select(
        "id", "linked", "rank", F.xxhash64("hub", "element").alias("key"))


def similar_pairs(sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets that agree by ``percent`` or more; ``sets`` has (id, bands), ``texts`` (id, text)."""
    members = sets.select("id", F.explode("bands").alias("key"))
    shared = written(members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    members = written(members.join(shared, "key"), "members")
    company = written(members.groupBy("id").agg(F.sum("n").alias("rank")), "company")
    first = _compared(written(_hub_pairs(members.drop("n").join(company, "id")), "pairs"), texts, percent)
    finer = _finer(first)
    open_keys = written(finer.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("linked").alias("all"))
                        .where("n > 1 and not all").select("key"), "buckets")
    second = _compared(written(_hub_pairs(written(finer.join(open_keys, "key"), "members")), "pairs"), texts, percent)
    groups = written(connected_components(_links(first).union(_links(second))), "groups")
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    finest = (_finer(second).join(groups, F.col("id") == F.col("node"), "left")
              .select("key", "id", F.coalesce("component", "id").alias("component")))
    apart = finest.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    left = written(finest.join(apart, "key", "left_semi").select("id", "component").distinct(), "left")
    if left.isEmpty():
        return links
    return links.union(_rare_links(left, texts, percent))


def near_duplicate_groups(docs: DataFrame, percent: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` (the smallest id reachable over links) of every document.

    Documents are linked if their sets agree by ``percent`` or more."""
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = written(texts.mapInArrow(partial(_sign, percent=percent),
                                      "id long, size long, first long, second long, bands array<long>"), "signed")
    alike = ["size", "first", "second"]
    classes = written(signed.where("size > 0").groupBy(*alike).agg(F.min("id").alias("leader")), "classes")
    leaders = classes.select(F.col("leader").alias("id"))
    sets = signed.where("size > 0").join(leaders, "id", "left_semi").select("id", "bands").dropDuplicates(["id"])
    found = connected_components(similar_pairs(sets, texts, percent))
    classes = written(classes.join(found, F.col("leader") == F.col("node"), "left")
                      .select(*alike, F.coalesce("component", "leader").alias("component")), "classes")
    return signed.join(classes, alike, "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def keep_one_of_each_group(docs: DataFrame, percent: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group."""
    groups = near_duplicate_groups(docs, percent, doc_id, text)
    (other,) = column_names(docs, "other")
    others = written(groups.where("id <> component").select(F.col("id").alias(other)).distinct(), "others")
    return docs.join(bounded_broadcast(others), F.col(doc_id).cast("long") == F.col(other), "left_anti")
