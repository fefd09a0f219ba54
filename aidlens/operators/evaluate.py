"""Evaluation of recorded or fitted scores: threshold metrics, ROC and PR summaries,
threshold sweeps and choice, leaderboards, winners and reproduction checks.

All operators take a scored table ``(group..., label, probability)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.functions.plan import count_if

LABEL, PROB = "label", "probability"
DEFAULT_THRESHOLD = 0.42
SWEEP_RANGE = (25, 70)  # thresholds k/100 for k in this inclusive range
RECALL_FLOOR = 0.80
# Quality goals of the project: (metric, comparison, bound).
GOALS = [("roc_auc", ">=", 0.80), ("balanced_accuracy", ">=", 0.75), ("recall", ">=", 0.80),
         ("f1", ">=", 0.75), ("fnr", "<=", 0.20)]
# Published validation figures of the frozen forest on its development year.
PUBLISHED_METRICS = {"roc_auc": 0.800659, "balanced_accuracy": 0.716870, "recall": 0.848535,
                     "precision": 0.624568, "f1": 0.719526, "fnr": 0.151465, "accuracy": 0.703308,
                     "average_precision": 0.744746}
TRIVIAL_MODELS = ("most_frequent", "stratified")
CURVE_BUCKETS = 1024


def latest_scores(batch_scores: DataFrame) -> DataFrame:
    """One probability per (model_version, anio, mrun): latest scored_at, then higher value.

    A single aggregate (partial on the map side), not a sort-based window."""
    s = batch_scores.where(F.col(PROB).isNotNull())
    return s.groupBy("model_version", "anio", "mrun").agg(
        F.max_by(F.col(PROB), F.struct("scored_at", PROB)).alias(PROB))


def scored_rows(batch_scores: DataFrame, staging: DataFrame, resolved_only: bool = True) -> DataFrame:
    lab = staging.select("anio", "mrun", F.col("obtuvo_beneficio_raw").alias(LABEL))
    if resolved_only:
        lab = lab.where(F.col(LABEL).isNotNull())
    return latest_scores(batch_scores).join(lab, ["anio", "mrun"])


def version_switch(scores: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """For each year and pair of model versions: how many applicants would get another answer from the new one.

    ``scores`` hold one probability for each (model_version, anio, mrun); values outside 0 to 1 are left out.  Each
    applicant's scores are brought together first, so versions aren't joined with one another."""
    valid = scores.where(F.col(PROB).between(0, 1) & ~F.isnan(PROB))
    versions = valid.groupBy("anio").agg(F.sort_array(F.collect_set("model_version")).alias("_v"))  # one row for each year
    pairs = versions.select("anio", F.explode("_v").alias("old_version"), "_v").select(
        "anio", "old_version", F.explode("_v").alias("new_version")).where("old_version < new_version")
    people = valid.groupBy("anio", "mrun").agg(F.map_from_entries(F.collect_list(F.struct("model_version", PROB))).alias("_p"))
    j = (people.join(labels.select("anio", "mrun", LABEL), ["anio", "mrun"], "left").join(F.broadcast(pairs), "anio")
         .withColumns({"_old": F.col("_p")[F.col("old_version")], "_new": F.col("_p")[F.col("new_version")]}))
    old, new, label = F.col("_old"), F.col("_new"), F.col(LABEL)
    both, was, now = old.isNotNull() & new.isNotNull(), old >= threshold, new >= threshold
    right = lambda answer: answer.cast("int") == label
    return j.groupBy("anio", "old_version", "new_version").agg(
        count_if(both).alias("scored_both"), count_if(old.isNotNull() & new.isNull()).alias("only_old"),
        count_if(new.isNotNull() & old.isNull()).alias("only_new"),
        count_if(~was & now).alias("gained"), count_if(was & ~now).alias("lost"),
        F.avg(new - old).alias("mean_change"), F.avg(F.abs(new - old)).alias("mean_abs_change"),
        count_if(both & label.isNotNull()).alias("labelled"),
        count_if(~right(was) & right(now)).alias("corrected"), count_if(right(was) & ~right(now)).alias("spoiled"))


def metric_columns(tp="tp", fp="fp", tn="tn", fn="fn") -> dict[str, F.Column]:
    tp, fp, tn, fn = (F.col(c).cast("double") for c in (tp, fp, tn, fn))
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    n = tp + fp + tn + fn
    spec = F.when(tn + fp > 0, tn / (tn + fp)).otherwise(0.0)
    return {"recall": recall, "precision": precision, "f1": f1, "fnr": 1.0 - recall,
            "accuracy": F.when(n > 0, (tp + tn) / n), "balanced_accuracy": (recall + spec) / 2.0}


def threshold_metrics(scored: DataFrame, groups: list[str], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    pred = F.col(PROB) >= F.lit(threshold)
    y = F.col(LABEL) == 1
    g = scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), count_if(pred & y).alias("tp"), count_if(pred & ~y).alias("fp"),
        count_if(~pred & ~y).alias("tn"), count_if(~pred & y).alias("fn"))
    m = metric_columns()
    return g.select(*groups, F.lit(float(threshold)).alias("threshold"), "n", "tp", "fp", "tn", "fn",
                    *[m[k].alias(k) for k in ("recall", "precision", "f1", "fnr", "accuracy", "balanced_accuracy")])


def score_curve(scored: DataFrame, groups: list[str], buckets: int = CURVE_BUCKETS) -> DataFrame:
    """Per distinct score (descending): counts at the score and cumulative tp, fp at >= score.

    Two-level prefix sum: distinct scores go to ordered buckets; a small window over
    bucket totals gives each bucket's offset, and the running sum runs within buckets."""
    d = scored.groupBy(*groups, F.col(PROB).alias("p")).agg(
        count_if(F.col(LABEL) == 1).alias("pos"), count_if(F.col(LABEL) != 1).alias("neg"))
    d = d.withColumn("_b", F.floor(F.col("p") * buckets))
    bt = d.groupBy(*groups, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(*groups).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    bt = bt.select(*groups, "_b", F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_otp"),
                   F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_ofp"),
                   F.sum("_bp").over(whole).alias("positives"), F.sum("_bn").over(whole).alias("negatives"))
    j = d.join(bt, [*groups, "_b"])
    w = Window.partitionBy(*groups, "_b").orderBy(F.col("p").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return j.select(*groups, "p", "pos", "neg", (F.col("_otp") + F.sum("pos").over(w)).cast("long").alias("tp"),
                    (F.col("_ofp") + F.sum("neg").over(w)).cast("long").alias("fp"),
                    F.col("positives").cast("long").alias("positives"), F.col("negatives").cast("long").alias("negatives"))


def roc_curve(scored: DataFrame, groups: list[str]) -> DataFrame:
    c = score_curve(scored, groups)
    return c.select(*groups, F.col("p").alias("threshold"), "tp", "fp",
                    F.when(F.col("positives") > 0, F.col("tp") / F.col("positives")).alias("tpr"),
                    F.when(F.col("negatives") > 0, F.col("fp") / F.col("negatives")).alias("fpr"))


def roc_auc(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting one half."""
    c = score_curve(scored, groups)
    g = c.groupBy(*groups).agg(
        F.first("positives").alias("positives"), F.first("negatives").alias("negatives"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_s"))
    return g.select(*groups, "positives", "negatives",
                    F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                           F.col("_s") / (F.col("positives").cast("double") * F.col("negatives"))).alias("roc_auc"))


def average_precision(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Step sum of precision over recall increments, one step per distinct score."""
    c = score_curve(scored, groups)
    g = c.groupBy(*groups).agg(F.first("positives").alias("positives"),
                               F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_s"))
    return g.select(*groups, "positives",
                    F.when(F.col("positives") > 0, F.col("_s") / F.col("positives")).alias("average_precision"))


def sweep_thresholds(k_range=SWEEP_RANGE) -> list[float]:
    return [k / 100 for k in range(k_range[0], k_range[1] + 1)]


def threshold_sweep(scored: DataFrame, groups: list[str], k_range=SWEEP_RANGE) -> DataFrame:
    """Threshold metrics at t = k/100 for every k in range, from one pass over the scores.

    Each score gets the index of the largest threshold at or below it; a cumulative sum
    over the (small) per-index counts then yields tp and fp at every threshold."""
    lo, hi = k_range
    p = F.col(PROB)
    c = F.floor(p * 100).cast("int")
    idx = F.when(p >= (c + 1) / 100.0, c + 1).when(p >= c / 100.0, c).otherwise(c - 1)
    idx = F.when(idx > hi, F.lit(hi)).otherwise(idx)
    y = F.col(LABEL) == 1
    per = scored.select(*groups, idx.alias("k"), y.alias("_y")).groupBy(*groups, "k").agg(
        count_if(F.col("_y")).alias("_pos"), count_if(~F.col("_y")).alias("_neg"))
    tot = per.groupBy(*groups).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    grid = tot.select(*groups, "_P", "_N", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("k"))
    j = grid.join(per.where(F.col("k") >= lo), [*groups, "k"], "left")
    w = Window.partitionBy(*groups).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    j = j.select(*groups, "k", "_P", "_N", F.sum(F.coalesce("_pos", F.lit(0))).over(w).alias("tp"),
                 F.sum(F.coalesce("_neg", F.lit(0))).over(w).alias("fp"))
    j = j.select(*groups, (F.col("k") / 100.0).alias("threshold"), F.col("tp").cast("long").alias("tp"),
                 F.col("fp").cast("long").alias("fp"), (F.col("_N") - F.col("fp")).cast("long").alias("tn"),
                 (F.col("_P") - F.col("tp")).cast("long").alias("fn"))
    m = metric_columns()
    return j.select(*groups, "threshold", "tp", "fp", "tn", "fn",
                    *[m[k].alias(k) for k in ("recall", "precision", "f1", "fnr", "balanced_accuracy")])


def select_threshold(sweep: DataFrame, groups: list[str], recall_floor: float = RECALL_FLOOR) -> DataFrame:
    """Best F1 among thresholds meeting the recall floor, then balanced accuracy, then
    precision, then the lower threshold; every threshold competes when none qualifies."""
    s = sweep.withColumn("feasible", F.col("recall") >= recall_floor)
    w = Window.partitionBy(*groups).orderBy(F.col("feasible").desc(), F.col("f1").desc(),
                                            F.col("balanced_accuracy").desc(), F.col("precision").desc(),
                                            F.col("threshold").asc())
    best = s.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return best.select(*groups, "threshold", "feasible", "f1", "recall", "precision", "balanced_accuracy")


def goals_met() -> F.Column:
    total = F.lit(0)
    for metric, op, bound in GOALS:
        cond = F.col(metric) >= bound if op == ">=" else F.col(metric) <= bound
        total = total + F.coalesce(cond, F.lit(False)).cast("int")
    return total


def leaderboard(metrics05: DataFrame, auc: DataFrame, ap: DataFrame, groups: list[str]) -> DataFrame:
    """Variants with their goals counted and a distinct 1-based position.

    The table has one row per variant, so the global ordering window is small."""
    j = metrics05.join(auc.select(*groups, "roc_auc"), groups, "left").join(
        ap.select(*groups, "average_precision"), groups, "left")
    j = j.withColumn("goals_met", goals_met())
    order = [F.col("roc_auc").desc_nulls_last(), F.col("balanced_accuracy").desc(), F.col("f1").desc()] + \
        [F.col(g).asc() for g in groups]
    j = j.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return j.select(*groups, "roc_auc", "average_precision", "balanced_accuracy", "recall", "f1", "fnr",
                    "goals_met", "position")


def variant_winners(board: DataFrame, model_col: str = "model_version", by: str = "anio",
                    trivial=TRIVIAL_MODELS) -> DataFrame:
    b = board.where(~F.col(model_col).isin(*trivial))
    criteria = {
        "best_auc": ("roc_auc", [F.col("roc_auc").desc_nulls_last()]),
        "best_recall": ("recall", [F.col("recall").desc(), F.col("fnr").asc(), F.col("roc_auc").desc_nulls_last()]),
        "best_goals": ("goals_met", [F.col("goals_met").desc(), F.col("balanced_accuracy").desc(),
                                     F.col("f1").desc(), F.col("roc_auc").desc_nulls_last()]),
    }
    out = None
    for name, (first, order) in criteria.items():
        w = Window.partitionBy(by).orderBy(*order, F.col(model_col).asc())
        r = (b.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
             .select(by, F.lit(name).alias("criterion"), model_col, F.col(first).cast("double").alias("value")))
        out = r if out is None else out.unionByName(r)
    return out


def holdout_table(scored: DataFrame, groups: list[str], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Metrics at a fixed threshold with AUC and average precision, one row per group."""
    m = threshold_metrics(scored, groups, threshold)
    auc = roc_auc(scored, groups)
    ap = average_precision(scored, groups)
    j = m.join(auc.select(*groups, "positives", "roc_auc"), groups, "left").join(
        ap.select(*groups, "average_precision"), groups, "left")
    return j.select(*groups, "n", "positives", "tp", "fp", "tn", "fn", "recall", "precision", "f1", "fnr",
                    "accuracy", "balanced_accuracy", "roc_auc", "average_precision")


def reproduction_check(observed: DataFrame, expected: dict | None = None, tolerance: float = 0.01) -> DataFrame:
    """One row per metric: expected, observed, absolute gap and whether it is within tolerance.

    ``observed`` is a one-row table holding the metric columns."""
    expected = expected or PUBLISHED_METRICS
    items = [F.struct(F.lit(k).alias("metric"), F.lit(float(v)).alias("expected"),
                      F.col(k).cast("double").alias("observed")) for k, v in expected.items()]
    long = observed.select(F.explode(F.array(*items)).alias("_m")).select("_m.*")
    gap = F.abs(F.col("observed") - F.col("expected"))
    return long.select("metric", "expected", "observed", gap.alias("gap"),
                       F.coalesce(gap <= tolerance, F.lit(False)).alias("within"))


def calibration(scored: DataFrame, groups: list[str], bins: int = 10) -> DataFrame:
    """Predicted probability against the observed rate, per equal part of the scale.

    Probabilities that are NaN or outside 0 to 1 are left out; the last bin includes 1."""
    p, y = F.col(PROB), F.col(LABEL).cast("double")
    valid = scored.where(~F.isnan(p) & p.between(0, 1))
    # Bounds are compared as k / bins, since multiplying could move a value on a bound to the next bin.
    edge = F.sequence(F.lit(1), F.lit(bins - 1))
    g = valid.groupBy(*groups, F.size(F.filter(edge, lambda k: k / F.lit(float(bins)) <= p)).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).cast("long").alias("positives"), F.avg(p).alias("mean_probability"),
        F.sum((p - y) * (p - y)).alias("_squares"))
    g = g.withColumn("observed_rate", F.col("positives") / F.col("n")).withColumn("gap", F.col("mean_probability") - F.col("observed_rate"))
    every = Window.partitionBy(*groups)
    mean = lambda c: F.sum(c).over(every) / F.sum("n").over(every)
    return g.select(*groups, "bin", "n", "positives", "mean_probability", "observed_rate", "gap",
                    mean(F.abs("gap") * F.col("n")).alias("calibration_error"), mean(F.col("_squares")).alias("brier"))


def subgroup_performance(scored: DataFrame, groups: list[str], dimensions: list[str],
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Selection and error rates of each category of each dimension, NULL as 'unknown'."""
    items = [F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d).cast("string"), F.lit("unknown")).alias("category"))
             for d in dimensions]
    y, chosen = F.col(LABEL) == 1, F.col(PROB) >= F.lit(threshold)
    counts = (scored.withColumn("_d", F.explode(F.array(*items))).groupBy(*groups, "_d").agg(
        F.count(F.lit(1)).alias("n"), count_if(y).alias("positives"), count_if(chosen).alias("_chosen"),
        count_if(chosen & y).alias("_hits")))
    share = lambda a, b: F.when(b > 0, a / b)
    whole = Window.partitionBy(*groups, "_d.dimension")
    n, pos, sel, hit = (F.col(c) for c in ("n", "positives", "_chosen", "_hits"))
    recall = share(hit, pos)
    return counts.select(*groups, "_d.dimension", "_d.category", "n", "positives", (pos / n).alias("base_rate"),
                         (sel / n).alias("selected_rate"), recall.alias("recall"),
                         share(sel - hit, n - pos).alias("false_positive_rate"), share(hit, sel).alias("precision"),
                         (recall - share(F.sum(hit).over(whole), F.sum(pos).over(whole))).alias("recall_gap"))
