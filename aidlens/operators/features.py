"""Feature preparation learned on a training year: rare-category grouping, z-score
scaling, one-hot feature vectors, the stratified split and balanced class weights.

Fitted parameters (categories, means, deviations) are tiny and are the only values
brought to the driver; every row-level step is a column expression."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.functions.plan import count_if
from aidlens.operators.profile import school_group

Y, LABEL = "anio_proceso", "obtuvo_beneficio"
NUMERIC = ["nem", "edad"]
ORDINAL = ["quintil_se4"]
NOMINAL = ["cod_depe", "genero", "nacionalidad"]
RARE_COLUMNS = ["cod_depe", "genero", "nacionalidad"]
RARE_THRESHOLD = 0.01
RARE_LABEL = -999
# Identifier and outcome-derived columns that must never be model features.
FORBIDDEN_FEATURES = {"mrun", "rut", "key", "obtuvo_beneficio", "obtuvo_beneficio_raw", "tipo_beneficio",
                      "beneficios_validos", "beneficios_asignados_raw", "tiene_gratuidad", "tiene_beca", "tiene_fscu",
                      "tiene_otro", "solo_desconocido", "tiene_valido", "tipo_alumno", "quintil_ingreso", "decil_dfe",
                      "beneficio_beca_fscu"}
SPLIT_SEED = 42
VALID_SHARE = 0.2
COPY_BLOCK = 10_000
SPLIT_BUCKETS = 4096


def assert_no_forbidden(columns) -> None:
    bad = sorted(set(c.lower() for c in columns) & FORBIDDEN_FEATURES)
    if bad:
        raise ValueError(f"forbidden feature columns: {bad}")


def rare_category_fit(train: DataFrame, columns=RARE_COLUMNS, threshold: float = RARE_THRESHOLD) -> DataFrame:
    """Per (column, non-null value): count, share of all rows, and whether it is kept."""
    n = train.groupBy().agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    items = [F.struct(F.lit(c).alias("column"), F.col(c).cast("int").alias("value")) for c in columns]
    long = train.select(F.explode(F.array(*items)).alias("_c")).select("_c.*").where(F.col("value").isNotNull())
    g = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")).withColumn("_k", F.lit(1))
    j = g.join(n, "_k")
    share = F.col("count") / F.col("_n")
    return j.select("column", "value", "count", F.round(share, 6).alias("share"), (share >= threshold).alias("kept"))


def apply_rare_grouping(df: DataFrame, fit_rows: list, other: int = RARE_LABEL) -> DataFrame:
    """Map values to themselves when kept, else to ``other``; NULL stays NULL."""
    kept: dict[str, list[int]] = {}
    for r in fit_rows:
        if r["kept"]:
            kept.setdefault(r["column"], []).append(int(r["value"]))
    out = df
    for c in {r["column"] for r in fit_rows}:
        vals = kept.get(c, [])
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.lit(None).cast("int"))
                             .when(F.col(c).isin(*vals), F.col(c)).otherwise(F.lit(other)))
    return out


def scaling_fit(train: DataFrame, columns=NUMERIC) -> DataFrame:
    items = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns]
    long = train.select(F.explode(F.array(*items)).alias("_c")).select("_c.*")
    return long.groupBy("column").agg(F.count("v").alias("n"), F.avg("v").alias("mean"),
                                      F.stddev_pop("v").alias("std_pop"))


def scale_columns(df: DataFrame, fit_rows: list) -> DataFrame:
    out = df
    for r in fit_rows:
        c, mean, sd = r["column"], r["mean"], r["std_pop"]
        centred = F.col(c).cast("double") - F.lit(mean)
        out = out.withColumn(c, centred / F.lit(sd) if sd else centred)
    return out


def nominal_categories(train: DataFrame, nominal: list[str]) -> dict[str, list]:
    """Ascending distinct non-null values of each nominal column (a fitted parameter)."""
    items = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("v"),
                      F.col(c).try_cast("double").alias("num")) for c in nominal]
    rows = (train.select(F.explode(F.array(*items)).alias("_c")).select("_c.*").where(F.col("v").isNotNull())
            .distinct().collect())
    cats: dict[str, list] = {c: [] for c in nominal}
    for r in rows:
        cats[r["column"]].append((r["num"], r["v"]))
    return {c: [v for _, v in sorted(vals, key=lambda t: (t[0] is None, t[0], t[1]))] for c, vals in cats.items()}


def prepare_nominal(df: DataFrame, group_cod_depe: bool = False) -> DataFrame:
    if group_cod_depe:
        return df.withColumn("cod_depe", school_group("cod_depe"))
    return df


def feature_array(numeric: list[str], nominal: list[str], cats: dict[str, list]) -> F.Column:
    """[numeric and ordinal values..., one 1.0/0.0 slot per learned category]."""
    slots = [F.col(c).cast("double") for c in numeric]
    for c in nominal:
        for v in cats[c]:
            slots.append(F.when(F.col(c).cast("string") == v, 1.0).otherwise(0.0))
    return F.array(*slots)


def feature_names(numeric: list[str], nominal: list[str], cats: dict[str, list]) -> list[str]:
    return list(numeric) + [f"{c}={v}" for c in nominal for v in cats[c]]


def complete_rows(df: DataFrame, required: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def build_feature_matrix(analytic: DataFrame, train_year: int = 2024, scored_year: int | None = None,
                         numeric=tuple(NUMERIC + ORDINAL), nominal=tuple(NOMINAL)) -> DataFrame:
    numeric, nominal = list(numeric), list(nominal)
    assert_no_forbidden(numeric + nominal)
    scored_year = train_year if scored_year is None else scored_year
    cats = nominal_categories(analytic.where(F.col(Y) == train_year), nominal)
    rows = complete_rows(analytic.where(F.col(Y) == scored_year), numeric)
    return rows.select(Y, feature_array(numeric, nominal, cats).alias("features"), LABEL)


def row_hash(df: DataFrame, seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def stratified_split(df: DataFrame, label: str = LABEL, valid_share: float = VALID_SHARE,
                     seed: int = SPLIT_SEED, buckets: int = SPLIT_BUCKETS) -> DataFrame:
    """Exact per-label quota of round(share · n) (halves up) validation rows.

    Identical rows are interchangeable, so rows are first counted per distinct profile
    (map-side combined, which also absorbs a profile holding a large share of rows).
    Profiles are ordered by a seeded hash of their values, so the same data and seed give
    the same split under any partitioning; the quota boundary is located from per-bucket
    counts, and only profiles inside the boundary bucket are ranked."""
    cols = df.columns
    prof = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    prof = prof.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    prof = prof.withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    bc = prof.groupBy(label, "_b").agg(F.sum("_c").alias("_bn"))
    wl = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    bc = (bc.withColumn("_cum", F.sum("_bn").over(wl))
          .withColumn("_q", F.floor(F.sum("_bn").over(Window.partitionBy(label)) * valid_share + 0.5)))
    bc = bc.withColumn("_before", F.col("_cum") - F.col("_bn"))
    j = prof.join(bc.select(label, "_b", "_before", "_cum", "_q"), [label, "_b"])
    w = Window.partitionBy(label, "_b").orderBy("_h", *[F.col(c).asc_nulls_first() for c in cols]) \
        .rowsBetween(Window.unboundedPreceding, 0)
    prior = F.col("_before") + F.sum("_c").over(w) - F.col("_c")
    n_valid = (F.when(F.col("_cum") <= F.col("_q"), F.col("_c"))
               .when(F.col("_before") >= F.col("_q"), F.lit(0))
               .otherwise(F.least(F.greatest(F.col("_q") - prior, F.lit(0)), F.col("_c"))))
    j = j.withColumn("_nv", n_valid)
    # A frequent profile's copies are made block by block in many tasks, not as one array in one.
    blocks = j.withColumn("_k", F.explode(F.sequence(F.lit(0), F.floor((F.col("_c") - 1) / COPY_BLOCK)))).repartition("_h", "_k")
    copies = F.sequence(F.col("_k") * COPY_BLOCK + 1, F.least(F.col("_c"), (F.col("_k") + 1) * COPY_BLOCK))
    rows = blocks.select(*cols, "_nv", F.explode(copies).alias("_i"))
    return rows.select(*cols, F.when(F.col("_i") <= F.col("_nv"), "valid").otherwise("train").alias("split"))


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    n = train.groupBy().agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    g = train.groupBy(label).agg(F.count(F.lit(1)).alias("count")).withColumn("_k", F.lit(1))
    return g.join(n, "_k").select(label, "count", (F.col("_n") / (2.0 * F.col("count"))).alias("weight"))


def with_weights(df: DataFrame, weights: DataFrame, label: str = LABEL, col: str = "weight") -> DataFrame:
    """Attach the (two-row) weight table by label."""
    return df.join(F.broadcast(weights.select(label, F.col("weight").alias(col))), label, "left")


def training_matrix(split: DataFrame, nominal=(*NOMINAL, "etnia")) -> tuple[DataFrame, dict]:
    """The rows of ``split`` with ``features``, and the preprocessing learned from its 'train' rows.

    Rare values of ``RARE_COLUMNS`` are grouped before the categories of all nominal columns are listed."""
    assert_no_forbidden([*NUMERIC, *ORDINAL, *nominal])
    kept = rare_category_fit(split.where("split = 'train'")).collect()  # one row for each value
    grouped = apply_rare_grouping(split.withColumn("_row", F.struct(*split.columns)), kept)
    cats = nominal_categories(grouped.where("split = 'train'"), list(nominal))
    fitted = {"numeric": NUMERIC + ORDINAL, "kept": sorted([r["column"], r["value"]] for r in kept if r["kept"]), "categories": cats}
    return grouped.select("_row.*", feature_array(NUMERIC + ORDINAL, list(nominal), cats).alias("features")), fitted
