"""Cohort build: award-code classification, per-person award roll-up, the one-to-one
join to applicants, the three-state label and the de-identified analytic layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.functions.plan import bounded_broadcast, count_if
from aidlens.functions.text import clean_key, norm_code, parse_decimal, parse_whole
from aidlens.operators.contracts import REQUIRED_TRACK, year_gate

FAMILIES = ("GRATUIDAD", "FSCU", "BECA")
AWARD_TYPES = ("GRATUIDAD", "FSCU", "BECA", "OTRO", "BENEFICIO_DESCONOCIDO", "SIN_BENEFICIO")
WHOLE_COLUMNS = ["quintil_se4", "decil_se4", "cod_depe", "genero", "nacionalidad", "edad", "etnia"]
NUMERIC_COLUMNS = ["nem"] + WHOLE_COLUMNS
STAGING_COLUMNS = [
    "anio", "mrun", "proceso", "nem", "quintil_se4", "decil_se4", "cod_depe", "genero", "nacionalidad",
    "edad", "etnia", "fec_nac", "nombre_region", "nombre_comuna", "beneficios_validos",
    "beneficios_asignados_raw", "tiene_gratuidad", "tiene_fscu", "tiene_beca", "tiene_otro",
    "tipo_beneficio", "solo_desconocido", "obtuvo_beneficio_raw",
]
_TEXT = ("mrun", "proceso", "fec_nac", "nombre_region", "nombre_comuna", "beneficios_validos", "beneficios_asignados_raw", "tipo_beneficio")
STAGING_SCHEMA = ", ".join(f"{c} {'string' if c in _TEXT else 'double' if c == 'nem' else 'int'}" for c in STAGING_COLUMNS)
ANALYTIC_COLUMNS = [
    "nem", "quintil_se4", "cod_depe", "edad", "genero", "nacionalidad", "etnia", "obtuvo_beneficio",
    "anio_proceso", "tipo_beneficio", "beneficios_validos", "beneficios_asignados_raw", "tiene_gratuidad",
    "tiene_beca", "tiene_fscu", "tiene_otro", "nombre_region", "nombre_comuna",
]
# Columns that identify a person; none may reach the analytic layer.
KEY_COLUMNS = ("mrun", "rut", "key")


def award_lines(awards: DataFrame, award_codes: DataFrame) -> DataFrame:
    """Every award row with its normalised key and code, the code class and catalog family."""
    catalog = bounded_broadcast(award_codes.select(
        F.col("code").alias("_cat_code"), F.col("family").alias("_family"), F.col("in_catalog").alias("_in_cat")))
    lines = awards.select("anio", "mrun", clean_key("mrun").alias("key"), norm_code().alias("code"))
    j = lines.join(catalog, F.col("code") == F.col("_cat_code"), "left")
    cls = (F.when(F.col("code") == "", "empty")
           .when(F.col("_in_cat") == F.lit(True), "valid")
           .when(F.col("_cat_code").isNotNull(), "unknown_seen")
           .otherwise("unknown_new"))
    return j.select("anio", "mrun", "key", "code", cls.alias("code_class"),
                    F.when(F.col("_in_cat") == F.lit(True), F.col("_family")).alias("family"))


def classify_award_codes(awards: DataFrame, award_codes: DataFrame) -> DataFrame:
    return award_lines(awards, award_codes).select("anio", "mrun", "code", "code_class")


def _sorted_join(values) -> F.Column:
    return F.array_join(F.array_sort(F.collect_set(values)), "|")


def award_rollup(awards: DataFrame, award_codes: DataFrame) -> DataFrame:
    """One row per (anio, person) with a non-empty code: code lists, family flags, award type.

    A single hash aggregate with map-side partial aggregation; the per-key sets are bounded
    by the number of distinct codes, so a hot key never builds an unbounded list."""
    lines = award_lines(awards, award_codes).where(F.col("key").isNotNull() & (F.col("code") != ""))
    valid = F.col("code_class") == "valid"

    def flag(cond):
        return F.max(F.when(valid & cond, 1).otherwise(0)).cast("int")

    g = lines.groupBy("anio", F.col("key").alias("mrun")).agg(
        _sorted_join(F.when(valid, F.col("code"))).alias("beneficios_validos"),
        _sorted_join(F.col("code")).alias("beneficios_asignados_raw"),
        flag(F.col("family") == "GRATUIDAD").alias("tiene_gratuidad"),
        flag(F.col("family") == "FSCU").alias("tiene_fscu"),
        flag(F.col("family") == "BECA").alias("tiene_beca"),
        flag(~F.col("family").isin(*FAMILIES)).alias("tiene_otro"),
        F.max(valid.cast("int")).alias("tiene_valido"),
        _sorted_join(F.when(~valid, F.col("code"))).alias("_unknown_codes"),
    )
    tipo = (F.when(F.col("tiene_gratuidad") == 1, "GRATUIDAD").when(F.col("tiene_fscu") == 1, "FSCU")
            .when(F.col("tiene_beca") == 1, "BECA").when(F.col("tiene_otro") == 1, "OTRO")
            .otherwise("BENEFICIO_DESCONOCIDO"))
    return g.select("anio", "mrun", "beneficios_validos", "beneficios_asignados_raw", "tiene_gratuidad",
                    "tiene_fscu", "tiene_beca", "tiene_otro", tipo.alias("tipo_beneficio"), "tiene_valido",
                    "_unknown_codes")


def unknown_only_applicants(awards: DataFrame, award_codes: DataFrame) -> DataFrame:
    r = award_rollup(awards, award_codes)
    return r.where(F.col("tiene_valido") == 0).select("anio", "mrun", F.col("_unknown_codes").alias("unknown_codes"))


def unknown_code_audit(awards: DataFrame, award_codes: DataFrame) -> DataFrame:
    """Per (anio, code) outside the valid catalog: lines, distinct persons, seen before."""
    lines = award_lines(awards, award_codes).where(F.col("code_class").isin("unknown_seen", "unknown_new"))
    per_person = lines.groupBy("anio", "code", "code_class", "key").agg(F.count(F.lit(1)).alias("_n"))
    return per_person.groupBy("anio", "code").agg(
        F.sum("_n").cast("long").alias("award_rows"),
        F.count("key").cast("long").alias("persons"),
        F.max(F.col("code_class") == "unknown_seen").alias("seen_before"))


def typed_applicants(applications: DataFrame) -> DataFrame:
    """Parse the numeric text columns and unify the birth-date alias."""
    have = set(applications.columns)
    cols = [F.col("anio"), F.col("mrun"), F.col("proceso")]
    for c in NUMERIC_COLUMNS:
        if c in have:
            cols.append((parse_decimal(c) if c == "nem" else parse_whole(c)).alias(c))
        else:
            cols.append(F.lit(None).cast("double" if c == "nem" else "int").alias(c))
    fec = [F.col(c) for c in ("fec_nac", "fec_nac_alu") if c in have]
    cols.append((F.coalesce(*fec) if fec else F.lit(None).cast("string")).alias("fec_nac"))
    for c in ("nombre_region", "nombre_comuna"):
        cols.append(F.col(c) if c in have else F.lit(None).cast("string").alias(c))
    return applications.select(*cols)


def population(applications: DataFrame, track: str = REQUIRED_TRACK) -> DataFrame:
    """Rows of the modelled track (exact match: case and spaces count)."""
    return applications.where(F.col("proceso") == track)


def null_key_rows(applications: DataFrame, track: str = REQUIRED_TRACK) -> DataFrame:
    """Rows of the track set aside because the stripped key is null or empty."""
    return population(applications, track).where(clean_key("mrun").isNull())


def cohort_staging(applications: DataFrame, awards: DataFrame, award_codes: DataFrame,
                   track: str = REQUIRED_TRACK, gate: DataFrame | None = None) -> DataFrame:
    """Yearly staging: track applicants joined one-to-one to their award roll-up.

    Years failing a contract error or the duplicate-key gate yield no rows.  The join is
    on (anio, key): the roll-up is already one row per key, so no row multiplies."""
    apps = population(applications, track).withColumn("_key", clean_key("mrun")).where(F.col("_key").isNotNull())
    apps = typed_applicants(apps.withColumn("mrun", F.col("_key")).drop("_key"))
    if gate is None:
        gate = year_gate(applications, awards)
    passing = gate.where("passed").select("anio")
    apps = apps.join(passing, "anio", "left_semi")
    roll = award_rollup(awards, award_codes).drop("_unknown_codes")
    j = apps.join(roll, ["anio", "mrun"], "left")
    matched = F.col("tiene_valido").isNotNull()
    label = (F.when(F.col("tiene_valido") == 1, 1).when(F.col("tiene_valido") == 0, F.lit(None))
             .otherwise(0).cast("int"))
    out = j.select(
        "anio", "mrun", "proceso", "nem", "quintil_se4", "decil_se4", "cod_depe", "genero", "nacionalidad",
        "edad", "etnia", "fec_nac", "nombre_region", "nombre_comuna",
        F.coalesce("beneficios_validos", F.lit("")).alias("beneficios_validos"),
        F.coalesce("beneficios_asignados_raw", F.lit("")).alias("beneficios_asignados_raw"),
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("tiene_gratuidad", "tiene_fscu", "tiene_beca", "tiene_otro")],
        F.when(matched, F.col("tipo_beneficio")).otherwise("SIN_BENEFICIO").alias("tipo_beneficio"),
        F.when(F.col("tiene_valido") == 0, 1).otherwise(0).cast("int").alias("solo_desconocido"),
        label.alias("obtuvo_beneficio_raw"),
    )
    return out


def analytic_layer(staging: DataFrame) -> DataFrame:
    """Resolved-label rows with predictors, label and analysis columns; no person key."""
    a = staging.where(F.col("obtuvo_beneficio_raw").isNotNull()).select(
        "nem", "quintil_se4", "cod_depe", "edad", "genero", "nacionalidad", "etnia",
        F.col("obtuvo_beneficio_raw").alias("obtuvo_beneficio"), F.col("anio").alias("anio_proceso"),
        "tipo_beneficio", "beneficios_validos", "beneficios_asignados_raw", "tiene_gratuidad", "tiene_beca",
        "tiene_fscu", "tiene_otro", "nombre_region", "nombre_comuna")
    assert_no_key(a)
    return a


def assert_no_key(df: DataFrame) -> None:
    leaked = [c for c in df.columns if c.lower() in KEY_COLUMNS]
    if leaked:
        raise ValueError(f"person key columns must not reach the analytic layer: {leaked}")


def match_breakdown(staging: DataFrame) -> DataFrame:
    lab = F.col("obtuvo_beneficio_raw")
    g = staging.groupBy("anio").agg(
        F.count(F.lit(1)).alias("applicants"), count_if(lab == 1).alias("with_valid"),
        count_if(lab.isNull()).alias("only_unknown"), count_if(lab == 0).alias("without_award"))
    return g.withColumn("pct_with_valid", F.round(100.0 * F.col("with_valid") / F.col("applicants"), 4))


def label_distribution(staging: DataFrame) -> DataFrame:
    lab = F.col("obtuvo_beneficio_raw")
    g = staging.groupBy("anio").agg(count_if(lab == 1).alias("label_1"), count_if(lab == 0).alias("label_0"),
                                    count_if(lab.isNull()).alias("label_null"), F.count(F.lit(1)).alias("_n"))
    res = F.col("label_1") + F.col("label_0")
    return g.select("anio", "label_1", "label_0", "label_null",
                    F.round(100.0 * F.col("label_null") / F.col("_n"), 4).alias("excluded_pct"),
                    F.round(F.when(res > 0, F.col("label_1") / res), 6).alias("positive_rate"))


def multi_award_count(staging: DataFrame) -> DataFrame:
    multi = F.size(F.split(F.col("beneficios_validos"), r"\|")) > 1
    return staging.groupBy("anio", "tipo_beneficio").agg(
        F.count(F.lit(1)).alias("applicants"), count_if((F.col("beneficios_validos") != "") & multi).alias("multi_award"))


def award_type_mix(staging: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    g = staging.groupBy("anio", "tipo_beneficio").agg(
        F.count(F.lit(1)).alias("applicants"),
        count_if(F.col("tiene_gratuidad") == 1).alias("with_gratuidad"),
        count_if(F.col("tiene_fscu") == 1).alias("with_fscu"),
        count_if(F.col("tiene_beca") == 1).alias("with_beca"))
    year_total = F.sum("applicants").over(Window.partitionBy("anio"))
    return g.select("anio", "tipo_beneficio", "applicants",
                    F.round(F.col("applicants") / year_total, 6).alias("share"),
                    "with_gratuidad", "with_fscu", "with_beca")


def track_counts(applications: DataFrame, track: str = REQUIRED_TRACK) -> DataFrame:
    return (applications.groupBy("anio", "proceso").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("in_population", F.coalesce(F.col("proceso") == track, F.lit(False))))


def etl_year_metrics(applications: DataFrame, awards: DataFrame, award_codes: DataFrame,
                     staging: DataFrame | None = None, track: str = REQUIRED_TRACK) -> DataFrame:
    """Per-year run metrics: row funnel, award code classes, matches and positive rate."""
    if staging is None:
        staging = cohort_staging(applications, awards, award_codes, track)
    src = applications.groupBy("anio").agg(
        F.count(F.lit(1)).alias("rows_source"),
        count_if(F.col("proceso") == track).alias("rows_fuas"),
        count_if((F.col("proceso") == track) & clean_key("mrun").isNull()).alias("fuas_null_keys"))
    lines = award_lines(awards, award_codes)
    cls = F.col("code_class")
    aw = lines.groupBy("anio").agg(
        F.count(F.lit(1)).alias("award_rows"), count_if(cls == "valid").alias("award_rows_valid"),
        count_if(cls.isin("unknown_seen", "unknown_new")).alias("award_rows_unknown"),
        count_if(cls == "empty").alias("award_rows_empty"))
    new_codes = (lines.where(cls == "unknown_new").select("anio", "code").distinct()
                 .groupBy("anio").agg(F.array_join(F.array_sort(F.collect_list("code")), "|").alias("new_unknown_codes")))
    only_unknown = (award_rollup(awards, award_codes).where(F.col("tiene_valido") == 0)
                    .groupBy("anio").agg(F.count(F.lit(1)).alias("keys_only_unknown")))
    lab = F.col("obtuvo_beneficio_raw")
    st = staging.groupBy("anio").agg(
        count_if(lab == 1).alias("matched_valid"), count_if(lab.isNull()).alias("matched_only_unknown"),
        count_if(lab == 0).alias("unmatched"),
        count_if(F.size(F.split("beneficios_validos", r"\|")) > 1).alias("multi_award"))
    j = (src.join(aw, "anio", "left").join(new_codes, "anio", "left").join(only_unknown, "anio", "left")
         .join(st, "anio", "left"))
    z = F.lit(0).cast("long")
    den = F.coalesce("matched_valid", z) + F.coalesce("unmatched", z)
    return j.select(
        "anio", "rows_source", "rows_fuas", "fuas_null_keys",
        *[F.coalesce(c, z).alias(c) for c in ("award_rows", "award_rows_valid", "award_rows_unknown", "award_rows_empty")],
        F.coalesce("new_unknown_codes", F.lit("")).alias("new_unknown_codes"),
        F.coalesce("keys_only_unknown", z).alias("keys_only_unknown"),
        *[F.coalesce(c, z).alias(c) for c in ("matched_valid", "matched_only_unknown", "unmatched")],
        F.round(F.when(den > 0, 100.0 * F.coalesce("matched_valid", z) / den), 4).alias("positive_rate_pct"),
        F.coalesce("multi_award", z).alias("multi_award"))


def approx_distinct_applicants(applications: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct stripped keys per (anio, track) by HyperLogLog++; rows stay exact."""
    return applications.groupBy("anio", "proceso").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(clean_key("mrun"), rsd).cast("double").alias("persons"))


def reapplicant_transitions(staging: DataFrame) -> DataFrame:
    """Per year after another one: how the benefit changed for people who had applied the year before."""
    now = staging.select("anio", "mrun", F.col("obtuvo_beneficio_raw").alias("_now"))
    before = staging.select((F.col("anio") + 1).alias("anio"), "mrun", F.col("obtuvo_beneficio_raw").alias("_before"),
                            F.lit(True).alias("_again"))
    years = before.select("anio").distinct()
    j = now.join(before, ["anio", "mrun"], "left").join(years, "anio", "left_semi")
    again, had, has = F.col("_again").isNotNull(), F.col("_before"), F.col("_now")
    kinds = {"kept": (had == 1) & (has == 1), "lost": (had == 1) & (has == 0), "gained": (had == 0) & (has == 1),
             "still_without": (had == 0) & (has == 0), "unresolved": had.isNull() | has.isNull()}
    g = j.groupBy("anio").agg(
        F.count(F.lit(1)).alias("applicants"), count_if(again).alias("reapplicants"),
        *[count_if(again & F.coalesce(cond, F.lit(False))).alias(k) for k, cond in kinds.items()],
        F.avg(F.when(~again, has.cast("double"))).alias("new_rate"))
    rate = lambda a, b: F.when(F.col(a) + F.col(b) > 0, F.col(a) / (F.col(a) + F.col(b)))
    return g.select("anio", "applicants", "reapplicants", *kinds, rate("kept", "lost").alias("keep_rate"),
                    rate("gained", "still_without").alias("gain_rate"), "new_rate")
