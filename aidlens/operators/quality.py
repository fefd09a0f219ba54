"""Data-quality operators: audited casts, birth dates, domains, duplicates, implausible
values, mis-decoded text, the yearly quality report and dataset fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.functions.digests import group_digests, row_hash
from aidlens.functions.plan import count_if
from aidlens.functions.text import clean_key, is_present, parse_number, ustrip
from aidlens.operators.cohort import NUMERIC_COLUMNS, population

# Allowed values of analytic columns checked by the quality alarms.
ANALYTIC_DOMAINS = {"quintil_se4": [1, 2, 3, 4, 5], "genero": [1, 2], "obtuvo_beneficio": [0, 1]}
PREDICTORS = ["nem", "quintil_se4", "cod_depe", "edad", "genero", "nacionalidad", "etnia"]
# Implausible-value rule: plausible age and school-score ranges, and the score sentinel.
AGE_RANGE = (15, 90)
NEM_RANGE = (300.0, 700.0)
NEM_SENTINEL = 100.0
TEXT_COLUMNS = ["proceso", "nombre_region", "nombre_comuna"]
# Signs of UTF-8 text decoded as Latin-1, and correctly decoded words expected in the data.
MOJIBAKE_SIGNS = ["Ã", " Â"]
KNOWN_WORDS = ["Región", "Ñuble", "Ñuñoa", "Biobío", "Los Ríos", "Araucanía"]


def audited_numeric_cast(applications: DataFrame, columns=tuple(NUMERIC_COLUMNS)) -> DataFrame:
    """Per (anio, column): values present, parsed and lost by the numeric parse."""
    have = set(applications.columns)
    items = []
    for c in columns:
        if c in have:
            pres, parsed = is_present(c), parse_number(c, whole=(c != "nem")).isNotNull()
        else:
            pres, parsed = F.lit(False), F.lit(False)
        items.append(F.struct(F.lit(c).alias("column"), pres.alias("_pres"), parsed.alias("_ok")))
    long = applications.select("anio", F.explode(F.array(*items)).alias("_c")).select("anio", "_c.*")
    g = long.groupBy("anio", "column").agg(count_if(F.col("_pres")).alias("present"),
                                           count_if(F.col("_pres") & F.col("_ok")).alias("parsed"))
    return g.withColumn("lost", F.col("present") - F.col("parsed"))


def align_birth_date_columns(applications: DataFrame) -> DataFrame:
    """Unify the two birth-date aliases into one text column and one parsed date."""
    have = set(applications.columns)
    a = F.col("fec_nac") if "fec_nac" in have else F.lit(None).cast("string")
    b = F.col("fec_nac_alu") if "fec_nac_alu" in have else F.lit(None).cast("string")
    text = F.coalesce(a, b)
    s = ustrip(text)
    iso = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    dmy = F.when(s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(s, "dd/MM/yyyy"))
    src = F.when(a.isNotNull(), "fec_nac").when(b.isNotNull(), "fec_nac_alu")
    return applications.select("anio", "mrun", text.alias("fec_nac"), F.coalesce(iso, dmy).alias("birth_date"),
                               src.alias("source_column"))


def domain_violations(analytic: DataFrame, domains=None) -> DataFrame:
    domains = domains or ANALYTIC_DOMAINS
    out = None
    for c, allowed in domains.items():
        bad = F.col(c).isNotNull() & ~F.col(c).isin(*allowed)
        g = analytic.groupBy("anio_proceso").agg(
            count_if(bad).alias("violations"),
            F.array_join(F.array_sort(F.collect_set(F.when(bad, F.col(c)))), ",").alias("bad_values"))
        g = g.select("anio_proceso", F.lit(c).alias("column"), "violations", "bad_values")
        out = g if out is None else out.unionByName(g)
    return out


def duplicate_profiles(analytic: DataFrame) -> DataFrame:
    """Rows repeating an identical earlier row (NULL equal to NULL), per year."""
    per_profile = analytic.groupBy(*analytic.columns).agg(F.count(F.lit(1)).alias("_n"))
    g = per_profile.groupBy("anio_proceso").agg(F.sum("_n").cast("long").alias("rows"),
                                               F.count(F.lit(1)).alias("distinct_rows"))
    return g.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def _edad_bad():
    return (F.col("edad") < AGE_RANGE[0]) | (F.col("edad") > AGE_RANGE[1])


def _nem_bad():
    return (F.col("nem") < NEM_RANGE[0]) | (F.col("nem") > NEM_RANGE[1]) | (F.col("nem") == NEM_SENTINEL)


def implausible_value_audit(analytic: DataFrame) -> DataFrame:
    e, n = F.col("edad"), F.col("nem")
    return analytic.groupBy("anio_proceso").agg(
        count_if(e < 15).alias("edad_lt_15"), count_if(e >= 60).alias("edad_ge_60"),
        count_if(e >= 80).alias("edad_ge_80"), count_if(e >= 90).alias("edad_ge_90"),
        count_if(e >= 100).alias("edad_ge_100"), count_if(n == NEM_SENTINEL).alias("nem_eq_100"),
        count_if(n < 300).alias("nem_lt_300"), count_if(_edad_bad()).alias("edad_rule_breaches"),
        count_if(_nem_bad()).alias("nem_rule_breaches"),
        F.min(e).cast("int").alias("edad_min"), F.max(e).cast("int").alias("edad_max"),
        F.min(n).alias("nem_min"), F.max(n).alias("nem_max"))


def _clip(c, lo, hi):
    """Null-preserving clip (greatest/least alone would turn NULL into a bound)."""
    return F.when(F.col(c).isNotNull(), F.least(F.greatest(F.col(c), F.lit(lo)), F.lit(hi)))


def implausible_value_rule(analytic: DataFrame, mode: str = "flag", split_col: str | None = None,
                           train_value: str = "train") -> DataFrame:
    """Flag implausible ages and scores and give clipped values.

    mode 'flag' keeps every row; 'drop_train' removes flagged rows only where ``split_col``
    equals ``train_value``, never from validation rows or other years."""
    flagged = analytic.select(
        *analytic.columns,
        F.coalesce(_edad_bad(), F.lit(False)).cast("int").alias("edad_implausible"),
        F.coalesce(_nem_bad(), F.lit(False)).cast("int").alias("nem_implausible"),
        _clip("edad", AGE_RANGE[0], AGE_RANGE[1]).cast("int").alias("edad_clipped"),
        F.when(F.col("nem") == NEM_SENTINEL, F.lit(NEM_RANGE[0]))
        .otherwise(_clip("nem", NEM_RANGE[0], NEM_RANGE[1])).cast("double").alias("nem_clipped"))
    if mode == "flag":
        return flagged
    if mode == "drop_train":
        if split_col is None:
            raise ValueError("drop_train needs the split column that marks training rows")
        bad = (F.col("edad_implausible") == 1) | (F.col("nem_implausible") == 1)
        return flagged.where(~((F.col(split_col) == train_value) & bad))
    raise ValueError(f"unknown mode {mode!r}")


def mojibake_audit(applications: DataFrame, columns=tuple(TEXT_COLUMNS)) -> DataFrame:
    """Per (anio, column): values with mis-decoding signs and with correctly decoded words."""
    have = set(applications.columns)
    items = []
    for c in columns:
        x = F.col(c) if c in have else F.lit(None).cast("string")
        bad = F.lit(False)
        for sgn in MOJIBAKE_SIGNS:
            bad = bad | x.contains(sgn)
        good = F.lit(False)
        for w in KNOWN_WORDS:
            good = good | x.contains(w)
        items.append(F.struct(F.lit(c).alias("column"), x.isNotNull().alias("_nn"),
                              F.coalesce(bad, F.lit(False)).alias("_bad"), F.coalesce(good, F.lit(False)).alias("_good")))
    long = applications.select("anio", F.explode(F.array(*items)).alias("_c")).select("anio", "_c.*")
    g = long.groupBy("anio", "column").agg(count_if(F.col("_nn")).alias("non_null"),
                                           count_if(F.col("_bad")).alias("bad_sign_rows"),
                                           count_if(F.col("_good")).alias("known_word_rows"))
    return g.withColumn("suspect", F.col("bad_sign_rows") > 0)


def dataset_fingerprint(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, anio): row count, and SHA-256 over the year's sorted row hashes."""
    out = None
    for name, df in tables.items():
        hashes = df.select("anio", row_hash(df).alias("hash"))
        g = group_digests(hashes, "anio", "hash", "hash").select(
            F.lit(name).alias("table_name"), "anio", "rows", F.col("sha256").alias("fingerprint"))
        out = g if out is None else out.unionByName(g)
    return out


def data_quality_report(applications: DataFrame, staging: DataFrame, analytic: DataFrame) -> DataFrame:
    """Per (anio, metric): row funnel, predictor nulls, cast losses and run-stopping alarms."""
    fuas = population(applications)
    have = set(applications.columns)
    keyed = clean_key("mrun").isNotNull()
    years = applications.select("anio").distinct()
    lost_cols = []
    for c in NUMERIC_COLUMNS:
        if c in have:
            lost = keyed & is_present(c) & parse_number(c, whole=(c != "nem")).isNull()
            lost_cols.append(count_if(lost).alias(f"lost_{c}"))
        else:
            lost_cols.append(F.lit(0).cast("long").alias(f"lost_{c}"))
    # One pass over the track's rows: the funnel count and every column's cast losses.
    f = fuas.groupBy("anio").agg(F.count(F.lit(1)).alias("rows_fuas"), *lost_cols)
    s = staging.groupBy("anio").agg(F.count(F.lit(1)).alias("rows_staging"))
    lab = F.col("obtuvo_beneficio")
    bad_dom = F.lit(0)
    for c, allowed in ANALYTIC_DOMAINS.items():
        bad_dom = bad_dom + (F.col(c).isNotNull() & ~F.col(c).isin(*allowed)).cast("int")
    a = analytic.groupBy(F.col("anio_proceso").alias("anio")).agg(
        F.count(F.lit(1)).alias("rows_analytic"), F.round(F.avg(lab), 6).alias("positive_rate"),
        *[count_if(F.col(p).isNull()).alias(f"null_{p}") for p in PREDICTORS],
        F.sum(bad_dom).cast("long").alias("domain_violations"),
        count_if(lab.isNull() | ~lab.isin(0, 1)).alias("label_not_binary"))
    key_leak = 1 if any(c.lower() in ("mrun", "rut") for c in analytic.columns) else 0
    wide = (years.join(f, "anio", "left").join(s, "anio", "left").join(a, "anio", "left")
            .withColumn("key_in_analytic", F.lit(key_leak)))
    counts = (["rows_fuas", "rows_staging", "rows_analytic"] + [f"null_{p}" for p in PREDICTORS]
              + [f"lost_{c}" for c in NUMERIC_COLUMNS])
    alarms = ["key_in_analytic", "domain_violations", "label_not_binary"]
    items = [F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("value"),
                      F.lit(False).alias("alarm")) for m in counts]
    items.append(F.struct(F.lit("positive_rate").alias("metric"), F.col("positive_rate").cast("double").alias("value"),
                          F.lit(False).alias("alarm")))
    for m in alarms:
        v = F.coalesce(F.col(m).cast("double"), F.lit(0.0))
        items.append(F.struct(F.lit(m).alias("metric"), v.alias("value"), (v > 0).alias("alarm")))
    return wide.select("anio", F.explode(F.array(*items)).alias("_m")).select("anio", "_m.*")


def raise_on_alarms(report: DataFrame) -> None:
    """Stop the run when any alarm is set; a year has three alarms at most."""
    hits = report.where("alarm").select("anio", "metric", "value").collect()
    if hits:
        raise RuntimeError("quality alarms: " + ", ".join(f"{r.anio}:{r.metric}={r.value}" for r in hits))
