"""Yearly profiling of the analytic layer: structure, summaries, outliers, category
rates, bands, effect sizes, correlations and chart data, all as long tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.functions.plan import count_if, unpivot_columns
from aidlens.functions.stats import exact_quantiles, mid_ranks, value_counts
from aidlens.session import cut_lineage

Y = "anio_proceso"
LABEL = "obtuvo_beneficio"
NUMERIC = ["nem", "edad"]
CATEGORICAL = ["quintil_se4", "cod_depe", "genero", "nacionalidad", "etnia"]
RARE_SHARE = 0.01
# School-score band edges (left-closed bands).
SCORE_BAND_EDGES = [0, 400, 450, 500, 550, 600, 650, 700, 750, 1000]
# School-type recode: code -> group; anything else is DESCONOCIDO.
SCHOOL_GROUPS = {1: "PUBLICO_MUNICIPAL", 2: "PUBLICO_MUNICIPAL", 6: "PUBLICO_MUNICIPAL",
                 3: "PARTICULAR_SUBVENCIONADO", 5: "PARTICULAR_SUBVENCIONADO", 4: "PARTICULAR_PAGADO"}
SCHOOL_UNKNOWN = "DESCONOCIDO"
DOMAIN_LIMIT = 20


def _long_numeric(analytic: DataFrame, cols=NUMERIC, keep=()) -> DataFrame:
    return unpivot_columns(analytic, [Y, *keep], list(cols), "column", "value", cast="double")


def structure_profile(analytic: DataFrame) -> DataFrame:
    """Per (year, column): type, nulls, exact distinct count and a small observed domain.

    One exploded pass: every cell becomes (year, column, text, numeric sort key); a single
    aggregation counts distinct values, and a per-group top-k keeps at most 21 of them."""
    cols = [c for c in analytic.columns if c != Y]
    types = dict((f.name, f.dataType.simpleString()) for f in analytic.schema.fields)
    numeric = ("int", "double", "bigint", "float", "smallint", "tinyint")
    items = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("_txt"),
                      (F.col(c).cast("double") if types[c] in numeric else F.lit(None).cast("double")).alias("_num"))
             for c in cols]
    cells = analytic.select(Y, F.explode(F.array(*items)).alias("_c")).select(Y, "_c.*")
    vc = cells.groupBy(Y, "column", "_txt", "_num").agg(F.count(F.lit(1)).alias("_f"))
    stats = vc.groupBy(Y, "column").agg(
        F.sum("_f").cast("long").alias("rows"),
        F.sum(F.when(F.col("_txt").isNull(), F.col("_f")).otherwise(0)).cast("long").alias("nulls"),
        F.count("_txt").cast("long").alias("distinct_values"))
    w = Window.partitionBy(Y, "column").orderBy(F.col("_num").asc_nulls_last(), F.col("_txt"))
    top = (vc.where(F.col("_txt").isNotNull()).withColumn("_rn", F.row_number().over(w))
           .where(F.col("_rn") <= DOMAIN_LIMIT + 1)
           .groupBy(Y, "column").agg(F.array_sort(F.collect_list(F.struct("_rn", "_txt"))).alias("_d")))
    type_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    j = stats.join(top, [Y, "column"], "left")
    return j.select(Y, "column", "rows", type_map[F.col("column")].alias("data_type"), "nulls", "distinct_values",
                    F.when(F.col("distinct_values") <= DOMAIN_LIMIT,
                           F.coalesce(F.array_join(F.transform("_d", lambda x: x["_txt"]), "|"), F.lit(""))).alias("domain"))


def numeric_summary(analytic: DataFrame, cols=NUMERIC) -> DataFrame:
    long = _long_numeric(analytic, cols)
    m = long.groupBy(Y, "column").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(value_counts(long, [Y, "column"], "value"), [Y, "column"], "value",
                        [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    j = m.join(q, [Y, "column"], "left")
    r = [F.round(c, 4).alias(c) for c in ("mean", "std", "min", "q1", "median", "q3", "max")]
    return j.select(Y, "column", "n", *r)


def numeric_summary_by_label(analytic: DataFrame, cols=NUMERIC) -> DataFrame:
    long = _long_numeric(analytic.where(F.col(LABEL).isin(0, 1)), cols, keep=(LABEL,))
    keys = [Y, "column", LABEL]
    m = long.groupBy(*keys).agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                                F.stddev_samp("value").alias("std"))
    q = exact_quantiles(value_counts(long, keys, "value"), keys, "value", [0.5], ["median"])
    j = m.join(q, keys, "left")
    return j.select(*keys, "n", F.round("mean", 4).alias("mean"), F.round("median", 4).alias("median"),
                    F.round("std", 4).alias("std"))


def iqr_outliers(analytic: DataFrame, cols=NUMERIC) -> DataFrame:
    long = _long_numeric(analytic, cols)
    keys = [Y, "column"]
    vc = value_counts(long, keys, "value")
    q = exact_quantiles(vc, keys, "value", [0.25, 0.75], ["q1", "q3"])
    q = (q.withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("lower", F.col("q1") - 1.5 * F.col("iqr")).withColumn("upper", F.col("q3") + 1.5 * F.col("iqr")))
    j = vc.join(q, keys)
    g = j.groupBy(*keys, "q1", "q3", "iqr", "lower", "upper").agg(
        F.sum("_f").cast("long").alias("n"),
        F.sum(F.when((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")), F.col("_f")).otherwise(0))
        .cast("long").alias("outliers"))
    return g.select(*keys, "n", *[F.round(c, 4).alias(c) for c in ("q1", "q3", "iqr", "lower", "upper")],
                    "outliers", F.round(F.col("outliers") / F.col("n"), 6).alias("outlier_share"))


def box_statistics(analytic: DataFrame, cols=NUMERIC) -> DataFrame:
    long = _long_numeric(analytic.where(F.col(LABEL).isNotNull()), cols, keep=(LABEL,))
    keys = [Y, "column", LABEL]
    vc = value_counts(long, keys, "value")
    q = exact_quantiles(vc, keys, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = (q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    j = vc.join(q, keys)
    # Whiskers end at the outermost values within the fences, so whatever lies beyond them lies beyond the fences.
    beyond = (F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))
    g = j.groupBy(*keys, "q1", "median", "q3").agg(
        F.sum("_f").cast("long").alias("n"),
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("whisker_high"),
        F.sum(F.when(beyond, F.col("_f")).otherwise(0)).cast("long").alias("fliers"))
    return g.select(*keys, "n", *[F.round(c, 4).alias(c) for c in ("q1", "median", "q3", "whisker_low", "whisker_high")], "fliers")


def category_rates(analytic: DataFrame, cols=CATEGORICAL) -> DataFrame:
    items = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("_v")) for c in cols]
    long = analytic.select(Y, LABEL, F.explode(F.array(*items)).alias("_c")).select(Y, LABEL, "_c.*")
    g = long.groupBy(Y, "column", "_v").agg(F.count(F.lit(1)).alias("count"), F.avg(LABEL).alias("_rate"))
    total = F.sum("count").over(Window.partitionBy(Y, "column"))
    share = F.col("count") / total
    return g.select(Y, "column", F.coalesce("_v", F.lit("NULL")).alias("value"), "count",
                    F.round(share, 6).alias("share"),
                    F.when(F.col("_v").isNotNull(), F.round("_rate", 4)).alias("positive_rate"),
                    (share < RARE_SHARE).alias("rare"))


def rare_categories(analytic: DataFrame, cols=CATEGORICAL) -> DataFrame:
    return category_rates(analytic, cols).where("rare").select(Y, "column", "value", "count", "share")


def rate_by_score_band(analytic: DataFrame, edges=SCORE_BAND_EDGES) -> DataFrame:
    lo_expr, hi_expr = None, None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (F.col("nem") >= lo) & (F.col("nem") < hi)
        lo_expr = F.when(cond, F.lit(float(lo))) if lo_expr is None else lo_expr.when(cond, F.lit(float(lo)))
        hi_expr = F.when(cond, F.lit(float(hi))) if hi_expr is None else hi_expr.when(cond, F.lit(float(hi)))
    b = analytic.select(Y, LABEL, lo_expr.alias("band_low"), hi_expr.alias("band_high")).where(F.col("band_low").isNotNull())
    g = b.groupBy(Y, "band_low", "band_high").agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("_r"))
    return g.select(Y, "band_low", "band_high", "n", F.round("_r", 4).alias("positive_rate"))


def effect_size(analytic: DataFrame, cols=NUMERIC) -> DataFrame:
    long = _long_numeric(analytic, cols, keep=(LABEL,)).where(F.col("value").isNotNull())
    v1 = F.when(F.col(LABEL) == 1, F.col("value"))
    v0 = F.when(F.col(LABEL) == 0, F.col("value"))
    g = long.groupBy(Y, "column").agg(
        F.count(v1).alias("n1"), F.count(v0).alias("n0"), F.avg(v1).alias("mean1"), F.avg(v0).alias("mean0"),
        F.var_samp(v1).alias("_s1"), F.var_samp(v0).alias("_s0"))
    n1, n0 = F.col("n1"), F.col("n0")
    pooled = F.when((n1 + n0 >= 3) & (n1 >= 2) & (n0 >= 2),
                    F.sqrt(((n1 - 1) * F.col("_s1") + (n0 - 1) * F.col("_s0")) / (n1 + n0 - 2)))
    d = F.when(pooled > 0, (F.col("mean1") - F.col("mean0")) / pooled).otherwise(F.lit(0.0))
    return g.select(Y, "column", "n1", "n0", F.round("mean1", 4).alias("mean1"), F.round("mean0", 4).alias("mean0"),
                    F.round(pooled, 4).alias("pooled_sd"), F.round(d, 4).alias("cohen_d"))


def _bounded_corr(cov: F.Column, vx: F.Column, vy: F.Column, n: F.Column) -> F.Column:
    ok = (n >= 2) & (vx > 0) & (vy > 0)
    # Clamp rounding overshoot into [-1, 1]; guarded because greatest/least skip NULL.
    return F.when(ok, F.round(F.least(F.greatest(cov / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0)), 4))


def pearson_correlations(analytic: DataFrame, variables=("nem", "edad", LABEL)) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair, in one pass over the rows.

    Each pair masks its values to rows where both are non-null, then uses Spark's
    numerically stable covariance and variance aggregates."""
    aggs, pairs = [], []
    for i, a in enumerate(variables):
        for j, b in enumerate(variables):
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
            aggs += [count_if(both).alias(f"n_{i}_{j}"), F.covar_samp(x, y).alias(f"c_{i}_{j}"),
                     F.var_samp(x).alias(f"vx_{i}_{j}"), F.var_samp(y).alias(f"vy_{i}_{j}")]
            pairs.append((i, j, a, b))
    g = analytic.groupBy(Y).agg(*aggs)
    items = [F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.col(f"n_{i}_{j}").alias("n"),
                      _bounded_corr(F.col(f"c_{i}_{j}"), F.col(f"vx_{i}_{j}"), F.col(f"vy_{i}_{j}"),
                                    F.col(f"n_{i}_{j}")).alias("r"))
             for i, j, a, b in pairs]
    return g.select(Y, F.explode(F.array(*items)).alias("_p")).select(Y, "_p.*")


def spearman_correlations(analytic: DataFrame, variables=("nem", "edad", "quintil_se4", LABEL)) -> DataFrame:
    """Spearman rho: mid-ranks over each pair's complete rows, then Pearson of the ranks.

    All ordered pairs are handled in one exploded pass: rows collapse to joint
    (pair, a, b) value counts, ranks come from cumulative marginal counts of those, and
    ranks are centred on their known mean (n + 1) / 2 before the weighted sums."""
    items = [F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.col(a).cast("double").alias("_a"),
                      F.col(b).cast("double").alias("_b")) for a in variables for b in variables]
    pairs = (analytic.select(Y, F.explode(F.array(*items)).alias("_p")).select(Y, "_p.*")
             .where(F.col("_a").isNotNull() & F.col("_b").isNotNull()))
    keys = [Y, "var_a", "var_b"]
    # Joint counts are bounded by distinct value pairs; checkpointed because three branches read them.
    joint = cut_lineage(pairs.groupBy(*keys, "_a", "_b").agg(F.count(F.lit(1)).alias("_w")))
    ra = mid_ranks(joint.groupBy(*keys, "_a").agg(F.sum("_w").alias("_f")), keys, "_a", "_ra").drop("_f")
    rb = mid_ranks(joint.groupBy(*keys, "_b").agg(F.sum("_w").alias("_f")), keys, "_b", "_rb").drop("_f", "_n")
    j = joint.join(ra, [*keys, "_a"]).join(rb, [*keys, "_b"])
    mid = (F.col("_n") + 1) / 2.0
    x, y, w = F.col("_ra") - mid, F.col("_rb") - mid, F.col("_w")
    g = j.groupBy(*keys).agg(F.sum(w).cast("long").alias("n"), F.sum(w * x * y).alias("_c"),
                             F.sum(w * x * x).alias("_vx"), F.sum(w * y * y).alias("_vy"))
    return g.select(*keys, "n", _bounded_corr(F.col("_c"), F.col("_vx"), F.col("_vy"), F.col("n")).alias("rho"))


def feature_histograms(analytic: DataFrame, specs=(("nem", 60, None), ("edad", 45, 60))) -> DataFrame:
    """Equal-width histograms with every bin present (empty ones count 0)."""
    out = None
    for col, bins, cap in specs:
        v = analytic.select(Y, F.col(col).cast("double").alias("value")).where(F.col("value").isNotNull())
        if cap is not None:
            v = v.where(F.col("value") <= cap)
        vc = v.groupBy(Y, "value").agg(F.count(F.lit(1)).alias("_f"))
        rng = vc.groupBy(Y).agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
        rng = rng.select(Y, F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("lo"),
                         F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("hi"))
        rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
        b = vc.join(rng, Y).withColumn(
            "bin", F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int"), F.lit(bins - 1)))
        cnt = b.groupBy(Y, "bin").agg(F.sum("_f").cast("long").alias("count"))
        grid = rng.select(Y, "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
        h = grid.join(cnt, [Y, "bin"], "left").select(
            Y, F.lit(col).alias("column"), "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_low"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_high"),
            F.coalesce("count", F.lit(0).cast("long")).alias("count"))
        out = h if out is None else out.unionByName(h)
    return out


def school_group(col: str = "cod_depe") -> F.Column:
    """Recode school type with one map lookup (compact when inlined into many slots)."""
    m = F.create_map(*[x for code, grp in SCHOOL_GROUPS.items() for x in (F.lit(code), F.lit(grp))])
    return F.coalesce(F.try_element_at(m, F.col(col).cast("int")), F.lit(SCHOOL_UNKNOWN))


def rate_by_school_group(analytic: DataFrame) -> DataFrame:
    g = analytic.groupBy(Y, school_group().alias("school_group")).agg(
        F.count(F.lit(1)).alias("n"), count_if(F.col(LABEL) == 1).alias("beneficiaries"))
    return g.withColumn("positive_rate", F.round(F.col("beneficiaries") / F.col("n"), 4))


def approx_numeric_quantiles(analytic: DataFrame, cols=NUMERIC, ps=(0.05, 0.25, 0.5, 0.75, 0.95),
                             accuracy: int = 10_000) -> DataFrame:
    """Sketch-based quantiles: rank error at most n/accuracy, memory bounded per group."""
    long = _long_numeric(analytic, cols)
    g = long.groupBy(Y, "column").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [float(p) for p in ps], accuracy).alias("_q"))
    items = [F.struct(F.lit(float(p)).alias("p"), F.col("_q")[i].alias("value")) for i, p in enumerate(ps)]
    return g.select(Y, "column", "n", F.explode(F.array(*items)).alias("_p")).select(Y, "column", "_p.p", "n", "_p.value")
