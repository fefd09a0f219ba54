"""Published yearly figures: applicants, benefit rates by group, and variable coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.functions.plan import count_if
from aidlens.functions.text import collapse_spaces, repair_latin1_mojibake, ustrip
from aidlens.functions.unicode import nfc
from aidlens.operators.cohort import population

# Default age bands: (label, lower bound inclusive, upper bound exclusive; None is open).
AGE_BANDS = [("<18", None, 18), ("18-19", 18, 20), ("20-24", 20, 25), ("25-29", 25, 30),
             ("30-39", 30, 40), ("40+", 40, None)]
COVERAGE_VARIABLES = ["nem", "quintil_se4", "decil_se4", "cod_depe", "genero", "nacionalidad", "edad", "etnia",
                      "fec_nac", "nombre_region", "nombre_comuna"]


def yearly_summary(staging: DataFrame) -> DataFrame:
    lab = F.col("obtuvo_beneficio_raw")
    g = staging.groupBy("anio").agg(
        F.count_distinct("mrun").alias("postulantes_mrun"), count_if(lab.isNotNull()).alias("casos_resueltos"),
        count_if(lab == 1).alias("beneficio_valido"))
    return g.withColumn("tasa_beneficio_pct", F.round(
        F.when(F.col("casos_resueltos") > 0, 100.0 * F.col("beneficio_valido") / F.col("casos_resueltos")), 2))


def _band(col: str, bands) -> F.Column:
    expr = None
    for label, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(col) >= lo)
        if hi is not None:
            cond = cond & (F.col(col) < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def rate_by_dimension(staging: DataFrame, age_bands=AGE_BANDS) -> DataFrame:
    """Rates per (anio, dimension, category); NULL values leave their dimension only."""
    resolved = staging.where(F.col("obtuvo_beneficio_raw").isNotNull())
    dims = F.array(
        F.struct(F.lit("genero").alias("dimension"), F.col("genero").cast("string").alias("categoria")),
        F.struct(F.lit("quintil").alias("dimension"), F.col("quintil_se4").cast("string").alias("categoria")),
        F.struct(F.lit("tramo_edad").alias("dimension"), _band("edad", age_bands).alias("categoria")))
    long = (resolved.select("anio", "obtuvo_beneficio_raw", F.explode(dims).alias("_d"))
            .select("anio", "obtuvo_beneficio_raw", "_d.dimension", "_d.categoria")
            .where(F.col("categoria").isNotNull()))
    g = long.groupBy("anio", "dimension", "categoria").agg(
        F.count(F.lit(1)).alias("casos"), count_if(F.col("obtuvo_beneficio_raw") == 1).alias("beneficiarios"))
    return g.withColumn("tasa_beneficio_pct", F.round(100.0 * F.col("beneficiarios") / F.col("casos"), 2))


def _filled(col: str) -> F.Column:
    return F.col(col).isNotNull() & (ustrip(col) != "")


def variable_coverage(applications: DataFrame) -> DataFrame:
    """Which variables exist in which year (track rows), with fill counts and shares."""
    fuas = population(applications)
    have = set(fuas.columns)
    cols = []
    for v in COVERAGE_VARIABLES:
        if v == "fec_nac":
            parts = [_filled(c) for c in ("fec_nac", "fec_nac_alu") if c in have]
            cond = parts[0] if len(parts) == 1 else (parts[0] | parts[1]) if parts else F.lit(False)
        else:
            cond = _filled(v) if v in have else F.lit(False)
        cols.append(count_if(cond).alias(v))
    wide = fuas.groupBy("anio").agg(F.count(F.lit(1)).alias("rows"), *cols)
    items = [F.struct(F.lit(v).alias("variable"), F.col(v).alias("filled")) for v in COVERAGE_VARIABLES]
    long = wide.select("anio", "rows", F.explode(F.array(*items)).alias("_v")).select("anio", "_v.variable", "rows", "_v.filled")
    return long.select("anio", "variable", "rows", "filled", (F.col("filled") > 0).alias("available"),
                       F.round(F.when(F.col("filled") > 0, 100.0 * F.col("filled") / F.col("rows")), 2).alias("filled_pct"))


def benefit_rate_by_quintile(staging: DataFrame) -> DataFrame:
    s = staging.where(F.col("obtuvo_beneficio_raw").isNotNull() & F.col("quintil_se4").isNotNull())
    g = s.groupBy("anio", "quintil_se4").agg(
        F.count(F.lit(1)).alias("applicants"), count_if(F.col("obtuvo_beneficio_raw") == 1).alias("beneficiaries"))
    return g.withColumn("rate", F.round(F.col("beneficiaries") / F.col("applicants"), 4))


def canonical_region(col: str = "nombre_region") -> F.Column:
    """Repair Latin-1 mojibake, NFC-normalise, strip, collapse inner spaces, upper-case."""
    return F.upper(collapse_spaces(ustrip(nfc(repair_latin1_mojibake(F.col(col))))))


def rate_by_region(staging: DataFrame) -> DataFrame:
    """Rates by region name, grouping spellings that differ only in damage, form, case or spacing.

    Counts are pre-aggregated per raw spelling first, so the Python normaliser sees each
    (year, spelling) once however many rows carry it."""
    s = staging.where(F.col("obtuvo_beneficio_raw").isNotNull() & F.col("nombre_region").isNotNull())
    pre = s.groupBy("anio", "nombre_region").agg(
        F.count(F.lit(1)).alias("_n"), count_if(F.col("obtuvo_beneficio_raw") == 1).alias("_b"))
    g = pre.withColumn("region", canonical_region()).groupBy("anio", "region").agg(
        F.sum("_n").cast("long").alias("casos"), F.sum("_b").cast("long").alias("beneficiarios"))
    return g.withColumn("rate", F.round(F.col("beneficiarios") / F.col("casos"), 4))


DOCUMENT_NOTES = {
    "method": "Rates are beneficiaries over applicants with a known outcome; unresolved cases are left out.",
    "benefit": "A benefit is at least one valid award in the year's award extract.",
}
RATE_SECTIONS = {"genero": "por_genero", "quintil": "por_quintil", "tramo_edad": "por_edad"}


def document(staging: DataFrame, applications: DataFrame) -> DataFrame:
    """The dashboard's data as one row: notes, yearly summary, rates by dimension and variable coverage.

    The lists have a few rows for each year and category, whatever the number of applicants."""
    rates = rate_by_dimension(staging)
    lists = {"resumen_anual": yearly_summary(staging)}
    lists |= {name: rates.where(F.col("dimension") == d).drop("dimension") for d, name in RATE_SECTIONS.items()}
    lists["cobertura"] = variable_coverage(applications)
    notes = F.struct(*[F.lit(v).alias(k) for k, v in DOCUMENT_NOTES.items()])
    row = staging.sparkSession.range(1).select("id", notes.alias("metadata"))
    for name, df in lists.items():
        row = row.join(df.agg(F.sort_array(F.collect_list(F.struct(*df.columns))).alias(name)).withColumn("id", F.lit(0)), "id")
    return row.drop("id")


def document_items(doc: DataFrame) -> DataFrame:
    """Every list item of a dashboard document as a row, with the list's name as ``section``."""
    def items(name, item, cases, winners, rate, available):
        rows = doc.select(F.explode(name).alias("x"))
        return rows.select(F.lit(name).alias("section"), F.col("x.anio").cast("int").alias("anio"), item.alias("item"),
                           F.col(cases).cast("long").alias("casos"), winners.cast("long").alias("beneficiarios"),
                           rate.cast("double").alias("tasa_beneficio_pct"), available.cast("boolean").alias("available"))

    none, rate = F.lit(None), F.col("x.tasa_beneficio_pct")
    out = items("resumen_anual", F.lit(""), "x.postulantes_mrun", F.col("x.beneficio_valido"), rate, none)
    for name in RATE_SECTIONS.values():
        out = out.unionByName(items(name, F.col("x.categoria"), "x.casos", F.col("x.beneficiarios"), rate, none))
    return out.unionByName(items("cobertura", F.col("x.variable"), "x.filled", none, none, F.col("x.available")))
