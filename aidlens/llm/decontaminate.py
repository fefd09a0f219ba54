"""Benchmark decontamination: which documents contain which test items.

An item counts as contained if a document has at least 80 % of the item's distinct five-word runs.  An
item is short and a document may be long, so their similarity is close to zero and says little; the
search instead estimates how much of the item lies in the document.  Items are partitioned by size, and
each size class keeps as many MinHash minima of an item's set as it needs for a contained item to be
missed in less than one of a million cases.  A document that has any of them is a candidate, and all
runs of the item are then looked up in the candidate's whole text.

Words are runs of letters and digits, lower-cased, so punctuation doesn't hide a match.  Texts of fewer
than five words form one run.  Null and empty texts or items match nothing.  A repeated item is reported
under each of its ids, and a repeated document once per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.functions.plan import bounded_broadcast
from aidlens.llm.common import column_names, written

SHINGLE = 5
CONTAINED = 0.8
MINIMA = 12  # 0.2 ** 12 is far below one in a million, also when a few minima coincide


def with_shingles(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and one row with the hash of each run of five words, as ``shingle``; none for a text without words."""
    word = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("word") - SHINGLE, F.lit(0))),
                       lambda i: F.xxhash64(*[F.get("word", i + k) for k in range(SHINGLE)]))
    return df.select(key, word.alias("word")).where(F.size("word") > 0).select(key, F.explode(runs).alias("shingle"))


def item_minima(items: DataFrame) -> DataFrame:
    """The sampled runs of each item: for every hash function, the run with the least value.

    Items are partitioned by the power of two of their size; small ones keep every run."""
    sized = items.withColumn("size_class", F.floor(F.log2("n_shingles")).cast("int"))
    functions = F.sequence(F.lit(1), F.when(F.col("size_class") < 4, F.lit(1)).otherwise(F.lit(MINIMA)))
    drawn = (sized.where("size_class >= 4").select("item", "size_class", "shingle", F.explode(functions).alias("function"))
             .groupBy("item", "size_class", "function")
             .agg(F.min_by("shingle", F.xxhash64("shingle", "function")).alias("shingle")))
    return (drawn.select("shingle").union(sized.where("size_class < 4").select("shingle"))).distinct()


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shingles`` of the item, ``n_found`` and ``containment``, one row per match."""
    runs = with_shingles(items.select(F.col(item_id).alias("item"), F.col(item_text).alias("body")), "item", "body")
    counts = runs.groupBy("item").agg(F.count_distinct("shingle").alias("n_shingles"))
    runs = written(runs.distinct().join(counts, "item"), "item-runs")
    minima = bounded_broadcast(written(item_minima(runs), "item-minima"))
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("body"))
    candidates = written(with_shingles(texts, "doc", "body").join(minima, "shingle", "left_semi")
                         .select("doc").distinct(), "candidates")
    full = with_shingles(texts.join(bounded_broadcast(candidates), "doc", "left_semi"), "doc", "body")
    found = (full.join(bounded_broadcast(runs), "shingle").groupBy("doc", "item", "n_shingles")
             .agg(F.count_distinct("shingle").alias("n_found")))
    return found.where(F.col("n_found") >= CONTAINED * F.col("n_shingles")).select(
        F.col("doc").alias(doc_id), F.col("item").alias(item_id), "n_shingles", "n_found",
        (F.col("n_found") / F.col("n_shingles")).alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no item."""
    (name,) = column_names(docs, "hit")
    hit = written(contained_items(docs, items).select(F.col("doc_id").alias(name)).distinct(), "contaminated")
    return docs.join(bounded_broadcast(hit), F.col("doc_id") == F.col(name), "left_anti")
