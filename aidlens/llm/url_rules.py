"""Allow and block rules for URLs, matched by a sort-merge sweep over reversed-host keys.

A rule names a host and a path prefix, and fits that host and all its subdomains.  Under its reversed
host (``com.example``) a rule's paths form one interval of the sorted order, so all rules of a host nest.
Each URL takes part once for every parent of its host that has rules; one sorted sweep over URLs and
rule starts then carries along the stack of rules that enclose the latest start, and the deepest one
that begins the URL's path is the host's answer.  The longest answer over all parents wins.

A null URL or one without ``://`` has an empty host and path and fits no rule.  Repeated URLs get equal
verdicts, and empty tables of pages or rules give empty or default results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aidlens.functions.plan import bounded_broadcast
from aidlens.llm.common import written

RULE_SCHEMA = "host string, path string, verdict string"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SWEEP_ROWS = 64  # URLs that meet in one sweep, unless their host has more rules


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or when there is no ``://``."""
    whole = F.coalesce(url, F.lit(""))
    part = lambda i: F.regexp_extract(whole, r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
    return F.translate(part(1), UPPER, LOWER), part(2)


def reversed_host(host: Column) -> Column:
    return F.concat_ws(".", F.reverse(F.split(host, r"\.")))


def nested_rules(rules: DataFrame) -> DataFrame:
    """Each rule under its reversed host with ``stack``: the rules of that host that begin its path."""
    keyed = rules.select(reversed_host(F.col("host")).alias("key"), F.col("path").alias("start"),
                         F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                                  F.concat("host", "path").alias("rule"), "verdict", F.col("path").alias("start"))
                         .alias("found")).dropDuplicates(["key", "start"])
    begins = keyed.select("key", "start", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("start")), lambda n: F.substring("start", F.lit(1), n))).alias("begin"))
    outer = keyed.select("key", F.col("start").alias("begin"), "found")
    return begins.join(outer, ["key", "begin"]).groupBy("key", "start").agg(
        F.sort_array(F.collect_list("found")).alias("stack"))


def match_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """A struct ``page`` of all columns of ``pages``, with ``host``, ``path``, ``rule`` and ``verdict``."""
    host, path = url_parts(F.col(url))
    nested = written(nested_rules(rules), "url-rules")
    ruled = bounded_broadcast(nested.groupBy("key").agg(F.count(F.lit(1)).alias("rules")))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda n: F.concat_ws(".", F.slice(F.reverse(labels), F.lit(1), n)))
    urls = (pages.select(host.alias("host"), path.alias("path")).distinct()
            .select("host", "path", F.explode(parents).alias("key")).join(ruled, "key"))
    urls = written(urls, "ruled-urls")
    # A busy host is dealt out over many sweeps, each with all of the host's rules; as a sweep holds at
    # least as many URLs as there are rules, the copies of rules never outnumber the URLs.
    sweeps = urls.groupBy("key").agg(
        F.ceil(F.count(F.lit(1)) / F.greatest(F.lit(SWEEP_ROWS), F.max("rules"))).alias("sweeps"))
    sweeps = bounded_broadcast(sweeps)
    starts = nested.join(sweeps, "key").select(
        "key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sweeps") - 1)).alias("sweep"),
        F.lit(None).cast("string").alias("host"), F.col("start").alias("path"), "stack")
    seen = urls.join(sweeps, "key").select(
        "key", F.pmod(F.xxhash64("host", "path"), F.col("sweeps")).alias("sweep"), "host", "path",
        F.lit(None).cast(nested.schema["stack"].dataType).alias("stack"))
    order = Window.partitionBy("key", "sweep").orderBy("path", F.col("host").isNotNull())
    open_rules = F.last("stack", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    swept = starts.unionByName(seen).withColumn("open", open_rules).where(F.col("host").isNotNull())
    fitting = F.filter("open", lambda r: F.startswith(F.col("path"), r["start"]))
    best = (swept.select("host", "path", F.array_max(fitting).alias("found")).where(F.col("found").isNotNull())
            .groupBy("host", "path").agg(F.max("found").alias("found")))
    judged = pages.select(F.struct(*pages.columns).alias("page"), host.alias("host"), path.alias("path"))
    return judged.join(best, ["host", "path"], "left").select(
        "page", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
