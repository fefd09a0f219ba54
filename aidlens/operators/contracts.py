"""Data contracts of the yearly extracts, and the gates that stop a year's build.

A column counts as present in a year when any row of that year holds it non-null, so a
yearly extract with a renamed or dropped column is caught even after all years are
unioned into one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.functions.plan import count_if, rows_from_structs
from aidlens.functions.text import clean_key, parse_decimal, ustrip

APPLICANT_REQUIRED = ["mrun", "proceso", "nem", "quintil_se4", "cod_depe", "genero", "nacionalidad"]
BIRTH_DATE_ALIASES = ["fec_nac", "fec_nac_alu"]
REQUIRED_TRACK = "FUAS"
# Allowed integer domains checked at ingest (inclusive bounds).
INGEST_DOMAINS = {"quintil_se4": (1, 5), "cod_depe": (1, 6), "genero": (0, 2), "nacionalidad": (0, 2)}
NEM_RANGE = (100.0, 700.0)
AWARD_REQUIRED = ["mrun", "beneficio_beca_fscu"]
DETAIL_LIMIT = 20


def _present_flags(df: DataFrame, cols: list[str]) -> list:
    """Per column, 1 when any row of the group holds it non-null (0 if absent from schema)."""
    have = set(df.columns)
    out = []
    for c in cols:
        e = F.max(F.when(F.col(c).isNotNull(), 1).otherwise(0)) if c in have else F.lit(0)
        out.append(e.alias(f"_p_{c}"))
    return out


def _missing_list(cols: list[str]):
    names = sorted(cols)
    items = F.array(*[F.when(F.col(f"_p_{c}") == 0, F.lit(c)) for c in names])
    arr = F.filter(items, lambda x: x.isNotNull())
    return arr


def _check(name: str, severity: str, count, detail=None):
    count = count.cast("long")
    return F.struct(F.lit(name).alias("check"), F.lit(severity).alias("severity"),
                    (count > 0).alias("failed"), count.alias("count"),
                    (detail if detail is not None else F.lit("")).alias("detail"))


def _duplicate_key_counts(df: DataFrame, year: str = "anio") -> DataFrame:
    """Per year: distinct non-empty keys seen twice or more, and rows beyond each first."""
    per_key = (df.select(year, clean_key("mrun").alias("_key")).where(F.col("_key").isNotNull())
               .groupBy(year, "_key").agg(F.count(F.lit(1)).alias("_n")))
    return per_key.groupBy(year).agg(
        count_if(F.col("_n") > 1).alias("duplicated_keys"),
        F.sum(F.col("_n") - 1).cast("long").alias("extra_rows"))


def _domain_details(df: DataFrame) -> DataFrame:
    """Per year: the first distinct 'column=value' domain violations in code-point order."""
    items = []
    for c, (lo, hi) in INGEST_DOMAINS.items():
        if c not in df.columns:
            continue
        v = parse_decimal(c)
        txt = F.when(v == F.floor(v), v.cast("long").cast("string")).otherwise(v.cast("string"))
        bad = v.isNotNull() & ((v != F.floor(v)) | (v < lo) | (v > hi))
        items.append(F.when(bad, F.concat(F.lit(f"{c}="), txt)))
    if not items:
        return df.select("anio").distinct().withColumn("detail", F.lit(""))
    exploded = (df.select("anio", F.explode(F.array(*items)).alias("item"))
                .where(F.col("item").isNotNull()).distinct())
    from pyspark.sql import Window
    w = Window.partitionBy("anio").orderBy("item")
    top = exploded.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= DETAIL_LIMIT)
    return top.groupBy("anio").agg(F.array_join(F.array_sort(F.collect_list("item")), ",").alias("detail"))


def applicant_contract_check(applications: DataFrame) -> DataFrame:
    """One row per (anio, check): errors that stop the year and warnings that do not."""
    df = applications
    have = set(df.columns)
    domain_bad = F.lit(False)
    for c, (lo, hi) in INGEST_DOMAINS.items():
        if c in have:
            v = parse_decimal(c)
            domain_bad = domain_bad | (v.isNotNull() & ((v != F.floor(v)) | (v < lo) | (v > hi)))
    nem = parse_decimal("nem") if "nem" in have else F.lit(None).cast("double")
    key = clean_key("mrun") if "mrun" in have else F.lit(None).cast("string")
    track = F.col("proceso") == REQUIRED_TRACK if "proceso" in have else F.lit(False)
    per_year = df.groupBy("anio").agg(
        *_present_flags(df, APPLICANT_REQUIRED + BIRTH_DATE_ALIASES),
        count_if(track).alias("_fuas"),
        count_if(domain_bad).alias("_domain"),
        count_if(nem.isNotNull() & ((nem < NEM_RANGE[0]) | (nem > NEM_RANGE[1]))).alias("_nem"),
        count_if(key.isNull()).alias("_null_keys"),
    )
    dups = _duplicate_key_counts(df) if "mrun" in have else per_year.select("anio").withColumn("extra_rows", F.lit(0))
    details = _domain_details(df)
    j = (per_year.join(dups.select("anio", "extra_rows"), "anio", "left")
         .join(details, "anio", "left"))
    missing = _missing_list(APPLICANT_REQUIRED)
    no_birth = ((F.col("_p_fec_nac") == 0) & (F.col("_p_fec_nac_alu") == 0)).cast("int")
    checks = [
        _check("missing_columns", "error", F.size(missing), F.array_join(missing, ",")),
        _check("missing_birth_date_column", "error", no_birth),
        _check("missing_required_track", "error", (F.col("_fuas") == 0).cast("int")),
        _check("invalid_domain", "error", F.col("_domain"), F.coalesce(F.col("detail"), F.lit(""))),
        _check("nem_out_of_range", "warning", F.col("_nem")),
        _check("null_keys", "warning", F.col("_null_keys")),
        _check("duplicate_keys", "warning", F.coalesce(F.col("extra_rows"), F.lit(0))),
    ]
    return rows_from_structs(j, ["anio"], checks)


def award_contract_check(awards: DataFrame) -> DataFrame:
    """One row per (anio, check): required columns (error), null keys and codes (warnings)."""
    df = awards
    have = set(df.columns)
    key = clean_key("mrun") if "mrun" in have else F.lit(None).cast("string")
    code = ustrip("beneficio_beca_fscu") if "beneficio_beca_fscu" in have else F.lit(None).cast("string")
    per_year = df.groupBy("anio").agg(
        *_present_flags(df, AWARD_REQUIRED),
        count_if(key.isNull()).alias("_null_keys"),
        count_if(code.isNull() | (code == "")).alias("_null_codes"),
    )
    missing = _missing_list(AWARD_REQUIRED)
    checks = [
        _check("missing_columns", "error", F.size(missing), F.array_join(missing, ",")),
        _check("null_keys", "warning", F.col("_null_keys")),
        _check("null_codes", "warning", F.col("_null_codes")),
    ]
    return rows_from_structs(per_year, ["anio"], checks)


def duplicate_key_gate(applications: DataFrame, track: str = REQUIRED_TRACK) -> DataFrame:
    """Per year, over rows of the modelled track: keys must be unique before the award join."""
    fuas = applications.where(F.col("proceso") == track)
    rows = fuas.groupBy("anio").agg(F.count(F.lit(1)).alias("fuas_rows"))
    dups = _duplicate_key_counts(fuas)
    return (rows.join(dups, "anio", "left")
            .select("anio", "fuas_rows",
                    F.coalesce("duplicated_keys", F.lit(0)).cast("long").alias("duplicated_keys"),
                    F.coalesce("extra_rows", F.lit(0)).cast("long").alias("extra_rows"))
            .withColumn("passed", F.col("duplicated_keys") == 0))


def year_gate(applications: DataFrame, awards: DataFrame, track: str = REQUIRED_TRACK) -> DataFrame:
    """Years whose build may proceed: no contract error in either extract and unique keys.

    Only the error conditions are computed: one aggregate pass over each extract for
    presence, track and domain checks, and one pass over the track's keys for duplicates.
    The result has one row per applications year."""
    have = set(applications.columns)
    domain_bad = F.lit(False)
    for c, (lo, hi) in INGEST_DOMAINS.items():
        if c in have:
            v = parse_decimal(c)
            domain_bad = domain_bad | (v.isNotNull() & ((v != F.floor(v)) | (v < lo) | (v > hi)))
    in_track = (F.col("proceso") == track) if "proceso" in have else F.lit(False)
    app = applications.groupBy("anio").agg(
        *_present_flags(applications, APPLICANT_REQUIRED + BIRTH_DATE_ALIASES),
        count_if(in_track).alias("_fuas"), count_if(domain_bad).alias("_domain"))
    missing = F.size(_missing_list(APPLICANT_REQUIRED))
    no_birth = (F.col("_p_fec_nac") == 0) & (F.col("_p_fec_nac_alu") == 0)
    app_ok = app.select("anio", ((missing == 0) & ~no_birth & (F.col("_fuas") > 0) & (F.col("_domain") == 0))
                        .alias("_app_ok"))
    awd = awards.groupBy("anio").agg(*_present_flags(awards, AWARD_REQUIRED))
    awd_ok = awd.select("anio", (F.size(_missing_list(AWARD_REQUIRED)) == 0).alias("_awd_ok"))
    if "mrun" in have:
        keys = (applications.where(in_track).select("anio", clean_key("mrun").alias("_key"))
                .where(F.col("_key").isNotNull()).groupBy("anio", "_key").agg(F.count(F.lit(1)).alias("_n")))
        dup_years = keys.where(F.col("_n") > 1).select("anio").distinct().withColumn("_dup", F.lit(True))
    else:
        dup_years = app_ok.select("anio").where(F.lit(False)).withColumn("_dup", F.lit(True))
    j = app_ok.join(awd_ok, "anio", "left").join(dup_years, "anio", "left")
    return j.select("anio", (F.col("_app_ok") & F.coalesce(F.col("_awd_ok"), F.lit(True))
                             & F.col("_dup").isNull()).alias("passed"))
