"""Quality filtering with limits that adapt to each language and source.

Every document gets a few text statistics.  Quantile sketches of those statistics, one set per
(lang, source), merge across tasks whatever the size of a group, and give each group its own upper
and lower limits in place of fixed cutoffs.  The limits are joined back and decide which documents stay.

Null, empty and blank texts have zero words and fail the base rule.  A null language or source is a
group of its own.  Repeated rows are judged alike, and an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidlens.llm.common import SPACES, words, written

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Limit:
    """How a statistic per word is limited: ``margin`` or ``spread`` interquartile ranges, whichever is more,
    above the upper quartile or below the lower one."""
    name: str
    statistic: str
    margin: float
    lower: bool = False

    def ratio(self) -> Column:
        return F.col(self.statistic) / F.nullif(F.col("n_words"), F.lit(0))


LIMITS = (
    Limit("symbols", "n_symbols", 0.1),
    Limit("dup_lines", "n_dup_lines", 0.1),
    Limit("repeats", "n_repeat_words", 0.4),
    Limit("word_length", "word_chars", 3.0),
    Limit("word_length_low", "word_chars", 2.0, lower=True),
)


def text_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """A struct ``doc`` of the ``keep`` columns, and word, symbol and repetition counts of each whole text.

    ``n_repeat_words`` counts the words lying in three-word windows that occur at least twice in the text."""
    body = F.coalesce(F.col(text), F.lit(""))
    held = F.struct(*[F.col(c) for c in keep]).alias("doc")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        held, words(F.col(text)).alias("_w"),
        F.length(F.regexp_replace(body, SPACES, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("_lines"))
    windows = F.when(F.size("_w") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("_w") - 3),
        lambda i: F.xxhash64(F.get("_w", i), F.get("_w", i + 1), F.get("_w", i + 2))))
    counted = counted.select(
        "doc", F.size("_w").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_g"))
    # Only texts in which some window repeats pay for sorting (window, position) pairs.
    paired = F.when(F.size(F.array_distinct("_g")) < F.size("_g"),
                    F.sort_array(F.transform("_g", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    counted = counted.withColumn("_s", paired).drop("_g")
    again = F.filter("_s", lambda x, i: (x["h"] == F.when(i > 0, F.get("_s", i - 1)["h"]))
                     | (x["h"] == F.get("_s", i + 1)["h"]))
    counted = counted.withColumn("_p", F.sort_array(F.transform(again, lambda x: x["i"]))).drop("_s")
    covered = F.aggregate(F.transform("_p", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_p", i + 1) - p, F.lit(3)))),
                          F.lit(0), lambda a, x: a + x)
    return counted.select("doc", *STATISTICS[:-1],
                          F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def adaptive_limits(stats: DataFrame, group: tuple[str, ...] = ("lang", "source"), spread: float = 4.0,
                    prior_rows: int = 200) -> DataFrame:
    """One row per group with a limit for each ratio, from mergeable quantile sketches.

    Documents that fail the base rule do not shape the limits.  A group of n documents moves from the
    limits of the whole table (as if ``prior_rows`` documents had them) to its own as n grows."""
    sound = stats.where(~base_failed()).select(*[F.col(f"doc.{c}").alias(c) for c in group], *STATISTICS)

    def limits(grouped) -> DataFrame:
        quartiles = grouped.agg(F.count(F.lit(1)).alias("n"), *[
            F.percentile_approx(x.ratio(), [0.25, 0.75], 1000).alias(x.name) for x in LIMITS])

        def limit(x: Limit) -> Column:
            low, high = F.get(x.name, F.lit(0)), F.get(x.name, F.lit(1))
            far = F.greatest(F.lit(x.margin), spread * (high - low))
            return (low - far if x.lower else high + far).alias(x.name)

        return quartiles.select(*[c for c in quartiles.columns if c in group], "n", *map(limit, LIMITS))

    whole = limits(sound.groupBy()).first()
    return limits(sound.groupBy(*group)).select(*group, *[
        ((F.col("n") * F.col(x.name) + prior_rows * F.lit(whole[x.name])) / (F.col("n") + prior_rows))
        .alias(x.name) for x in LIMITS])


def judge(stats: DataFrame, limits: DataFrame, group: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``stats`` with ``base_failed``, ``kept`` and a struct ``limits`` of the limits that held."""
    right = limits.select(F.struct(*group).alias("_group"), F.struct(*[x.name for x in LIMITS]).alias("limits"))
    same = reduce(and_, [F.col(f"doc.{c}").eqNullSafe(F.col(f"_group.{c}")) for c in group])
    beyond = [x.ratio() < F.col(f"limits.{x.name}") if x.lower else x.ratio() > F.col(f"limits.{x.name}")
              for x in LIMITS]
    # One sum over all rules, because Spark would evaluate the statistics anew for each rule in a filter.
    broken = reduce(add, [F.coalesce(rule, F.lit(False)).cast("int") for rule in [base_failed(), *beyond]])
    return (stats.join(right, same, "left").drop("_group")
            .withColumn("base_failed", base_failed()).withColumn("kept", broken == 0))


def document_verdicts(docs: DataFrame, group: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The verdict on every document, without its text: ``doc`` (all other columns), statistics and ``kept``."""
    stats = written(text_statistics(docs, [c for c in docs.columns if c != "text"]), "text-statistics")
    return judge(stats, adaptive_limits(stats, group), group)


def keep_sound_documents(docs: DataFrame, group: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged.  The texts are read twice rather than shuffled once."""
    stats = written(text_statistics(docs, list(group)), "text-statistics")
    limits = written(adaptive_limits(stats, group), "quality-limits")
    judged = judge(text_statistics(docs, docs.columns), limits, group)
    return judged.where("kept").select("doc.*")
