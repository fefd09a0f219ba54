"""Jobs that apply each corpus operator to a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.functions.plan import bounded_broadcast
from aidlens.llm import quality_classifier, quality_rules, ranked_search, sharding, url_rules
from aidlens.llm.bpe import encode_and_decode
from aidlens.llm.common import read_benchmark, read_documents
from aidlens.llm.decontaminate import contained_items
from aidlens.llm.language_model import score_documents
from aidlens.llm.line_runs import repeated_runs
from aidlens.llm.near_duplicates import near_duplicate_groups
from aidlens.llm.repeated_passages import repeated_passages
from aidlens.llm.toxicity import toxicity_scores

WORD_VOCABULARY = "word_bpe_49k.json"  # in the folder that TOKENIZER_DIR names
# Host, path and verdict of the page rules.
PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]
QUALITY_TRAINING_ROWS = 20_000  # labelled documents that the quality classifier learns from at most


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, one row for each document and item."""
    return contained_items(read_documents(spark, data_dir), read_benchmark(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    coded = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the filter's verdict for every document."""
    judged = quality_rules.document_verdicts(read_documents(spark, data_dir))
    return judged.select("doc.doc_id", *quality_rules.STATISTICS, "base_failed", "kept", "doc.lang", "doc.source",
                         "limits")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its host and path."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, url_rules.RULE_SCHEMA)
    return url_rules.match_urls(pages, rules).select("page.page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    placed = sharding.assign_shards(read_documents(spark, data_dir), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stays."""
    groups = near_duplicate_groups(read_documents(spark, data_dir), percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))


def removable_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that stood in an earlier one, with their offsets."""
    return repeated_passages(read_documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def removable_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of lines that repeat an earlier run."""
    return repeated_runs(read_documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity_scores(docs, docs.join(bounded_broadcast(labels.where(~held_out)), "doc_id"), ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer each document is to those labelled as good than to all documents."""
    good = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where("quality = 1")
    return score_documents(read_documents(spark, data_dir), good)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from at most ``QUALITY_TRAINING_ROWS`` of four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    sample = labels.where(~held_out & F.col("quality").isNotNull()).orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(QUALITY_TRAINING_ROWS)
    weights = quality_classifier.train(docs.join(F.broadcast(sample), "doc_id"), label="quality")
    return quality_classifier.quality_scores(docs, weights, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    index = ranked_search.build_index(read_documents(spark, data_dir))
    return ranked_search.search(index, read_benchmark(spark, data_dir), 10, "item_id").withColumnRenamed("query_id", "item_id")
