"""Dashboard tables: region grouping laws and variable coverage."""

import unicodedata

from aidlens.operators import dashboard


def _staging(spark, regions):
    rows = [(2024, str(i), r, 1 if i % 2 else 0) for i, r in enumerate(regions)]
    return spark.createDataFrame(rows, "anio int, mrun string, nombre_region string, obtuvo_beneficio_raw int")


def test_region_spellings_group_together(spark):
    base = "Región de Ñuble Oriente"
    variants = [base, base.upper(), "  " + base + " ", base.replace(" ", "  "),
                unicodedata.normalize("NFD", base), base.encode("utf-8").decode("latin-1"), "Región  de Ñuble\tOriente"]
    out = dashboard.rate_by_region(_staging(spark, variants)).collect()
    assert len(out) == 1 and out[0].casos == len(variants) and out[0].region == "REGIÓN DE ÑUBLE ORIENTE"


def test_region_keeps_distinct_names(spark):
    out = dashboard.rate_by_region(_staging(spark, ["Región A", "Región B", None])).collect()
    assert sorted(r.region for r in out) == ["REGIÓN A", "REGIÓN B"]


def test_variable_coverage(spark):
    df = spark.createDataFrame(
        [(2019, "FUAS", "600", None, None, " "), (2019, "FUAS", "", None, "2005-01-01", None),
         (2019, "fuas", "500", "1", None, None)],
        "anio int, proceso string, nem string, etnia string, fec_nac string, fec_nac_alu string")
    r = {x.variable: x for x in dashboard.variable_coverage(df).collect()}
    assert r["nem"].rows == 2 and r["nem"].filled == 1 and r["nem"].filled_pct == 50.0
    assert not r["etnia"].available and r["etnia"].filled_pct is None
    assert r["fec_nac"].filled == 1
    assert not r["decil_se4"].available
