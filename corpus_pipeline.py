"""Prepares a corpus for training: filter, remove repeats, decontaminate and tokenise.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before has kept.  Its result is
written as Parquet and read again by the next, so a lost executor costs one stage's work at most."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.llm.bpe import encode_and_decode
from aidlens.llm.common import read_benchmark, read_documents, written
from aidlens.llm.decontaminate import drop_contaminated
from aidlens.llm.jobs import WORD_VOCABULARY
from aidlens.llm.line_runs import delete_repeated_runs
from aidlens.llm.near_duplicates import keep_one_of_each_group
from aidlens.llm.quality_rules import keep_sound_documents


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or the limits of their language and source."""
    return keep_sound_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that stood in the corpus before, and documents of which nothing is left."""
    return delete_repeated_runs(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word runs agree by 80 % or more."""
    return keep_one_of_each_group(docs, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, data_dir))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text and the text that they decode to."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("tokens", tokens),
]


def stage_results(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """What each stage passes on, one after the other."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
        yield docs


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents of ``data_dir``."""
    *_, docs = stage_results(spark, data_dir)
    return docs


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents and words each stage removes, by source and language.

    Words are runs of characters other than Unicode white space, so lines cut from kept documents count too."""
    group = ["source", "lang"]

    def counted(docs: DataFrame, stage: int) -> DataFrame:
        words = F.coalesce(F.regexp_count("text", F.lit(r"(?U)\S+")), F.lit(0))
        return docs.groupBy(*group).agg(F.count(F.lit(1)).alias("documents"), F.sum(words).alias("words")).withColumn("stage", F.lit(stage))

    given = written(counted(read_documents(spark, data_dir), 0), "documents-given")
    none = given.select(*group, F.lit(0).cast("long").alias("documents"), F.lit(0).cast("long").alias("words"),
                        F.explode(F.sequence(F.lit(1), F.lit(len(STAGES)))).alias("stage"))
    for number, docs in enumerate(stage_results(spark, data_dir), 1):
        none = none.unionByName(counted(docs, number))
    left = given.unionByName(none).groupBy(*group, "stage").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    order = Window.partitionBy(*group).orderBy("stage")
    columns = [column for name in ("documents", "words") for column in (
        F.first(name).over(order).alias(f"{name}_given"), (F.lag(name).over(order) - F.col(name)).alias(f"{name}_removed"),
        F.col(name).alias(f"{name}_left"))]
    names = F.array(*[F.lit(name) for name, _ in STAGES])
    return left.select(*group, "stage", F.get(names, F.col("stage") - 1).alias("stage_name"), *columns).where("stage > 0").select(
        *group, "stage", "stage_name", *[f"{n}_{side}" for side in ("given", "removed", "left") for n in ("documents", "words")])
