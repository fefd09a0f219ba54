"""Monitoring: population stability of features and scores, metric decay, the combined
status with its alerts, the policy decision and report reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from aidlens.functions.digests import differing_parts, hashed
from aidlens.session import cut_lineage

EPSILON = 1e-6
DECILES = [i / 10 for i in range(11)]
# PSI status bounds: below the first is stable, below the second watch, else high drift.
PSI_BOUNDS = (0.10, 0.25)
# Metric decay bounds: below the first is stable, below the second watch, else high.
DECAY_BOUNDS = (0.02, 0.05)
DECAY_METRICS = ["roc_auc", "balanced_accuracy", "recall", "precision", "f1", "accuracy", "average_precision", "fnr"]
LOWER_IS_BETTER = ("fnr",)
CATEGORICAL_FEATURES = ["quintil_se4", "cod_depe", "genero", "nacionalidad", "etnia"]
NUMERIC_FEATURES = ["nem", "edad"]
MODEL_FEATURES = ["nem", "quintil_se4", "cod_depe", "edad", "genero", "nacionalidad"]
SEVERITY = {"stable": 0, "watch": 1, "high_drift": 2, "high_degradation": 2}
POLICY = {"stable": ("continue", True, False), "watch": ("continue_with_monitoring", True, False),
          "high_drift": ("manual_review", True, True), "high_degradation": ("manual_review", True, True)}
POLICY_DEFAULT = ("manual_review", False, True)


def psi_status(psi: F.Column) -> F.Column:
    return (F.when(psi.isNull(), "high_drift").when(psi < PSI_BOUNDS[0], "stable")
            .when(psi < PSI_BOUNDS[1], "watch").otherwise("high_drift"))


def decay_status(d: F.Column) -> F.Column:
    return (F.when(d < DECAY_BOUNDS[0], "stable").when(d < DECAY_BOUNDS[1], "watch")
            .otherwise("high_degradation"))


def severity(status: F.Column) -> F.Column:
    m = F.create_map(*[x for k, v in SEVERITY.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[status], F.lit(3))


def psi_from_counts(counts: DataFrame, keys: list[str], eps: float = EPSILON) -> DataFrame:
    """PSI per key from per-category counts ``_bn`` (baseline) and ``_cn`` (current).

    Shares are floored at eps and renormalised on each side; NULL when a side is empty."""
    w = Window.partitionBy(*keys)
    c = counts.select(*keys, F.col("_bn").cast("double").alias("_bn"), F.col("_cn").cast("double").alias("_cn"))
    c = c.withColumn("_bt", F.sum("_bn").over(w)).withColumn("_ct", F.sum("_cn").over(w))
    c = (c.withColumn("_bs", F.greatest(F.when(F.col("_bt") > 0, F.col("_bn") / F.col("_bt")).otherwise(0.0), F.lit(eps)))
         .withColumn("_cs", F.greatest(F.when(F.col("_ct") > 0, F.col("_cn") / F.col("_ct")).otherwise(0.0), F.lit(eps))))
    c = c.withColumn("_bs", F.col("_bs") / F.sum("_bs").over(w)).withColumn("_cs", F.col("_cs") / F.sum("_cs").over(w))
    g = c.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("categories"), F.first("_bt").alias("_bt"), F.first("_ct").alias("_ct"),
        F.sum((F.col("_cs") - F.col("_bs")) * F.log(F.col("_cs") / F.col("_bs"))).alias("_psi"))
    return g.select(*keys, "categories", F.when((F.col("_bt") > 0) & (F.col("_ct") > 0), F.col("_psi")).alias("psi"))


def value_counts(rows: DataFrame, features: list[str], periods: list[str] | None = None) -> DataFrame:
    """How often each value of each feature occurs (``n``), NULL included, in all rows or for each of ``periods``.

    These counts add up over periods, and every drift measure follows from them, so they can be kept in place of the
    rows.  All values are compared as numbers."""
    items = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    keys = periods or []
    return rows.select(*keys, F.explode(F.array(*items)).alias("_f")).groupBy(*keys, "_f.feature", "_f.value").agg(
        F.count(F.lit(1)).alias("n"))


def both_sides(baseline: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """``value_counts`` of two sides put together: keys, value, and the counts ``_bn`` and ``_cn``."""
    one = baseline.select(*keys, "value", F.col("n").alias("_bn"), F.lit(0).cast("long").alias("_cn"))
    other = current.select(*keys, "value", F.lit(0).cast("long").alias("_bn"), F.col("n").alias("_cn"))
    return _added(one.unionByName(other), [*keys, "value"])


def _added(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("_bn").alias("_bn"), F.sum("_cn").alias("_cn"))


def _for_each(baseline: DataFrame, name: str, values: list[str]) -> DataFrame:
    """One row per feature or metric, so that a report names each even when there are no data."""
    return baseline.sparkSession.createDataFrame([(v,) for v in values], f"{name} string")


def categorical_psi(baseline: DataFrame, current: DataFrame, features=CATEGORICAL_FEATURES) -> DataFrame:
    """PSI of categorical features, NULL a category."""
    features = list(features)
    counts = both_sides(value_counts(baseline, features), value_counts(current, features), ["feature"])
    return (_for_each(baseline, "feature", features).join(psi_from_counts(counts, ["feature"]), "feature", "left")
            .fillna(0, ["categories"]))


def binned_psi(counts: DataFrame, keys: list[str], edges: DataFrame | None = None) -> DataFrame:
    """PSI of numeric features from counts of ``both_sides``: keys, bins, psi.

    Bins end at the baseline's deciles, or at the given ``edges``; they are right-closed, and the outer ones open.
    NULLs are dropped, and the PSI is NULL when that leaves a side empty.  With fewer than 3 different edges the raw
    values are compared as categories instead."""
    known = counts.where("value is not null")
    if edges is None:
        deciles = F.percentile("value", F.array(*map(F.lit, DECILES)), F.col("_bn"))
        edges = known.where("_bn > 0").groupBy(*keys).agg(F.array_sort(F.array_distinct(deciles)).alias("edges"))
    edges = counts.select(*keys).distinct().join(edges, keys, "left")
    enough = edges.where(F.size("edges") >= 3)
    inner = F.slice("edges", 2, F.size("edges") - 2)
    binned = known.join(enough, keys).select(*keys, (1 + F.size(F.filter(inner, lambda e: e < F.col("value")))).alias("bin"), "_bn", "_cn")
    every = enough.select(*keys, F.explode(F.sequence(F.lit(1), F.size("edges") - 1)).alias("bin"),
                          F.lit(0).cast("long").alias("_bn"), F.lit(0).cast("long").alias("_cn"))
    by_bin = psi_from_counts(_added(binned.unionByName(every), [*keys, "bin"]), keys)
    few = edges.where(F.coalesce(F.size("edges"), F.lit(0)) < 3).select(*keys)
    psi = by_bin.unionByName(psi_from_counts(counts.join(few, keys, "left_semi"), keys))
    filled = _added(known, keys).where("_bn > 0 and _cn > 0").select(*keys, F.lit(True).alias("_filled"))
    return psi.join(filled, keys, "left").select(
        *keys, F.col("categories").alias("bins"), F.when(F.col("_filled"), F.col("psi")).alias("psi"))


def numeric_psi(baseline: DataFrame, current: DataFrame, features=NUMERIC_FEATURES,
                approx_accuracy: int | None = None) -> DataFrame:
    """``binned_psi`` of two sets of rows; with ``approx_accuracy`` the deciles come from a sketch."""
    features, edges = list(features), None
    if approx_accuracy:
        items = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        sketch = F.percentile_approx("value", F.array(*map(F.lit, DECILES)), approx_accuracy)
        edges = (baseline.select(F.inline(items)).where("value is not null").groupBy("feature")
                 .agg(F.array_sort(F.array_distinct(sketch)).alias("edges")))
    counts = both_sides(value_counts(baseline, features), value_counts(current, features), ["feature"])
    return (_for_each(baseline, "feature", features).join(binned_psi(counts, ["feature"], edges), "feature", "left")
            .select("feature", F.coalesce("bins", F.lit(0)).alias("bins"), "psi"))


def feature_psi(counts: DataFrame, keys: list[str]) -> DataFrame:
    """PSI of every feature from counts of ``both_sides``, binned if the feature is numeric; ``keys`` hold feature."""
    numeric = F.col("feature").isin(NUMERIC_FEATURES)
    return binned_psi(counts.where(numeric), keys).select(*keys, "psi").unionByName(
        psi_from_counts(counts.where(~numeric), keys).select(*keys, "psi"))


def drift_report(baseline: DataFrame, current: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Per model feature: PSI, missing shares and status; overall status from the largest PSI.

    Each side is read once, for its value counts."""
    features = list(features)
    counts = cut_lineage(both_sides(value_counts(baseline, features), value_counts(current, features), ["feature"]))
    share = lambda n: F.round(F.sum(F.when(F.col("value").isNull(), F.col(n)).otherwise(0)) / F.nullif(F.sum(n), F.lit(0)), 6)
    missing = counts.groupBy("feature").agg(share("_bn").alias("baseline_missing"), share("_cn").alias("current_missing"))
    j = (_for_each(baseline, "feature", features).join(feature_psi(counts, ["feature"]), "feature", "left")
         .join(missing, "feature", "left"))
    j = j.select("feature", F.round("psi", 6).alias("psi_r"), psi_status(F.col("psi")).alias("status"),
                 "baseline_missing", "current_missing")
    mx = F.max("psi_r").over(Window.partitionBy(F.lit(1)))
    return j.select("feature", F.col("psi_r").alias("psi"), "baseline_missing", "current_missing", "status",
                    mx.alias("max_psi"), psi_status(mx).alias("overall_status"))


def live_drift(baseline: DataFrame, current: DataFrame, period: str) -> DataFrame:
    """Per period of ``current`` and feature: its rows, PSI against ``baseline`` and status.

    Both sides are ``value_counts``, ``current`` by period, so a new period needs only its own rows."""
    periods = [r[0] for r in current.select(period).distinct().collect()]  # months, so there are few
    each = F.array(*map(F.lit, periods)).cast(ArrayType(current.schema[period].dataType))
    counts = cut_lineage(both_sides(baseline.withColumn(period, F.explode(each)), current, [period, "feature"]))
    rows = current.groupBy(period, "feature").agg(F.sum("n").alias("profiles"))
    return rows.join(feature_psi(counts, [period, "feature"]), [period, "feature"], "left").select(
        period, "feature", "profiles", "psi", psi_status(F.col("psi")).alias("status"))


def performance_decay(baseline: DataFrame, current: DataFrame, model_col: str = "model_version",
                      metrics=DECAY_METRICS, models: tuple[str, ...] = ()) -> DataFrame:
    """Per metric: decay from a baseline metrics row to a current one, and the worst status.

    ``models`` get a row for each metric even when a year has no scores; a decay that can't be told is
    the worst."""
    def long(df, name):
        items = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias(name)) for m in metrics]
        return df.select(model_col, F.explode(F.array(*items)).alias("_m")).select(model_col, "_m.*")
    j = long(baseline, "baseline").join(long(current, "current"), [model_col, "metric"], "full" if models else "inner")
    if models:
        rows = baseline.sparkSession.createDataFrame([(v, m) for v in models for m in metrics],
                                                     f"{model_col} string, metric string")
        j = rows.join(j, [model_col, "metric"], "left")
    raw = F.when(F.col("metric").isin(*LOWER_IS_BETTER), F.col("current") - F.col("baseline")).otherwise(
        F.col("baseline") - F.col("current"))
    d = F.when(raw.isNotNull(), F.greatest(raw, F.lit(0.0)))
    j = j.select(model_col, "metric", "baseline", "current", F.round(d, 6).alias("degradation"),
                 decay_status(d).alias("status"))
    w = Window.partitionBy(model_col)
    worst = F.max(severity(F.col("status"))).over(w)
    return j.select(model_col, "metric", "baseline", "current", "degradation", "status",
                    F.max("degradation").over(w).alias("max_degradation"),
                    F.when(worst == 0, "stable").when(worst == 1, "watch").otherwise("high_degradation")
                    .alias("overall_status"))


def monitoring_status(drift: DataFrame, decay: DataFrame, model_version: str | F.Column) -> DataFrame:
    """The more severe of the two overall statuses (drift wins ties), plus one alert per
    non-stable feature or metric, or a single 'none' row."""
    mv = model_version if isinstance(model_version, F.Column) else F.lit(model_version)
    d_over = drift.agg(F.first("overall_status").alias("_ds"))
    p_over = decay.agg(F.first("overall_status").alias("_ps"))
    overall = d_over.withColumn("_k", F.lit(1)).join(p_over.withColumn("_k", F.lit(1)), "_k").select(
        "_k", F.when(severity(F.col("_ps")) > severity(F.col("_ds")), F.col("_ps")).otherwise(F.col("_ds"))
        .alias("overall_status"))
    alerts = (drift.where(F.col("status") != "stable")
              .select(F.lit("data_drift").alias("kind"), F.col("feature").alias("name"), "status",
                      F.col("psi").alias("value"))
              .unionByName(decay.where(F.col("status") != "stable")
                           .select(F.lit("performance").alias("kind"), F.col("metric").alias("name"), "status",
                                   F.col("degradation").alias("value"))))
    none = alerts.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0).select(
        F.lit("none").alias("kind"), F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("double").alias("value"))
    rows = alerts.unionByName(none).withColumn("_k", F.lit(1))
    return overall.join(rows, "_k").select(mv.alias("model_version"), "overall_status", "kind", "name", "status", "value")


def policy_decision(status: DataFrame) -> DataFrame:
    """Action for the monitoring status; the policy never retrains or replaces a model."""
    one = status.groupBy("model_version").agg(F.first("overall_status").alias("overall_status"))
    act, allowed, review = F.lit(POLICY_DEFAULT[0]), F.lit(POLICY_DEFAULT[1]), F.lit(POLICY_DEFAULT[2])
    for name, (a, m, r) in POLICY.items():
        hit = F.col("overall_status") == name
        act, allowed, review = (F.when(hit, a).otherwise(act), F.when(hit, m).otherwise(allowed),
                                F.when(hit, r).otherwise(review))
    return one.select("model_version", "overall_status", act.alias("action"), allowed.alias("model_allowed"),
                      review.alias("manual_review"), F.lit(False).alias("retrain"), F.lit(False).alias("replace"))


def reconcile(stored: DataFrame, generated: DataFrame) -> DataFrame:
    """Rows that differ between two tables with the same columns, as a multiset.

    Only parts of the tables with different digests are compared row by row.  Each surplus occurrence becomes one
    row with its side and the row as sorted-key JSON."""
    cols = sorted(stored.columns)
    st, gen = hashed(stored.select(*cols), *cols), hashed(generated.select(*cols), *cols)
    parts = differing_parts(st, gen, [])
    st, gen = (rows.join(parts, "part", "left_semi").select(*cols) for rows in (st, gen))

    def js(df, side):
        return df.select(F.lit(side).alias("side"),
                         F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).alias("row_json"))
    return js(st.exceptAll(gen), "only_stored").unionByName(js(gen.exceptAll(st), "only_generated"))


def year_over_year_summary(drift: DataFrame, decay: DataFrame, status: DataFrame, policy: DataFrame,
                           model_version: str, baseline_year: int, current_year: int) -> DataFrame:
    """One row tying drift, decay, combined status and policy together."""
    d = drift.agg(F.max("max_psi").alias("max_psi"), F.first("overall_status").alias("drift_status"))
    p = decay.agg(F.max("max_degradation").alias("max_degradation"), F.first("overall_status").alias("performance_status"))
    s = status.agg(F.first("overall_status").alias("overall_status"),
                   F.sum((F.col("kind") != "none").cast("int")).cast("int").alias("alerts"))
    pol = policy.select("action", "model_allowed")
    k = F.lit(1)
    j = (d.withColumn("_k", k).join(p.withColumn("_k", k), "_k").join(s.withColumn("_k", k), "_k")
         .join(pol.withColumn("_k", k), "_k"))
    return j.select(F.lit(model_version).alias("model_version"), F.lit(baseline_year).alias("baseline_year"),
                    F.lit(current_year).alias("current_year"), "max_psi", "drift_status", "max_degradation",
                    "performance_status", "overall_status", "alerts", "action", "model_allowed")


def score_distribution_drift(scores: DataFrame, comparisons, value: str = "probability") -> DataFrame:
    """PSI of recorded score distributions for each ((version, year), (version, year)) pair."""
    out = None
    for (bv, by), (cv, cy) in comparisons:
        base = scores.where((F.col("model_version") == bv) & (F.col("anio") == by)).select(F.col(value).alias("score"))
        cur = scores.where((F.col("model_version") == cv) & (F.col("anio") == cy)).select(F.col(value).alias("score"))
        p = numeric_psi(base, cur, ["score"])
        rows_b = base.agg(F.count(F.lit(1)).alias("baseline_rows")).withColumn("_k", F.lit(1))
        rows_c = cur.agg(F.count(F.lit(1)).alias("current_rows")).withColumn("_k", F.lit(1))
        r = (p.withColumn("_k", F.lit(1)).join(rows_b, "_k").join(rows_c, "_k")
             .select(F.lit(bv).alias("baseline_version"), F.lit(by).alias("baseline_year"),
                     F.lit(cv).alias("current_version"), F.lit(cy).alias("current_year"),
                     "baseline_rows", "current_rows", "psi", psi_status(F.col("psi")).alias("status")))
        out = r if out is None else out.unionByName(r)
    return out
