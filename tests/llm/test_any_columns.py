"""Every stage of the corpus pipeline and every operator takes tables with any extra columns, and empty ones."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aidlens.llm import language_model, near_duplicates, repeated_passages, sharding, toxicity
from tests.llm.test_corpus import made_up_texts

# Names that the operators use for columns of their own.
TAKEN = ["id", "body", "key", "cut", "hit", "other", "wanted", "doc", "item", "shingle", "rank", "score", "component", "lines", "unit",
         "start", "end", "digest", "m", "n", "label", "toxic", "half", "target", "block", "limits", "n_words", "kept", "size", "shard", "slot"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s") for i, t in enumerate(made_up_texts())]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.select("*", *[F.lit("taken").alias(c) for c in TAKEN])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages(spark, docs, small_dir, name, stage):
    if name == "tokens" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    plain = stage(spark, docs.drop(*TAKEN), small_dir)
    found = stage(spark, docs, small_dir)
    assert found.columns[:len(docs.columns)] == docs.columns
    same = plain.columns
    assert sorted(found.select(same).collect(), key=str) == sorted(plain.collect(), key=str)
    assert found.where("id = 'taken' and key = 'taken'").count() == plain.count()
    assert stage(spark, docs.limit(0), small_dir).count() == 0


def test_operators(docs):
    passages = repeated_passages.repeated_passages(docs)
    assert repeated_passages.remove_passages(docs, passages).columns == docs.columns
    good = docs.select("doc_id").where("doc_id < 5")
    assert language_model.score_documents(docs, good).count() == docs.count()
    labelled = docs.withColumn("toxic", F.col("doc_id").cast("int") % 2)
    assert toxicity.toxicity_scores(docs, labelled, ["doc_id", "half"]).count() == docs.count()
    assert near_duplicates.near_duplicate_groups(docs, 85).count() == docs.count()
    assert sharding.assign_shards(docs, 4).count() == docs.count()
