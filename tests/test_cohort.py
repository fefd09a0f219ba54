"""Cohort build: award roll-up cases worked by hand, and the staging-based queries
checked against DuckDB reference SQL over the sample tables."""

import pytest
from pyspark.sql import functions as F

from aidlens import reference_sql
from aidlens.operators import cohort
from aidlens.plans import cohort_jobs
from tests.conftest import assert_same_rows, duck

CODES = [("GRATUIDAD", "GRATUIDAD", True), ("FSCU", "FSCU", True), ("BBIC", "BECA", True),
         ("RETTIG", "BECA", True), ("BNM I", "BECA", True), ("BSA", "EN_REVISION", False)]


@pytest.fixture()
def codes(spark):
    return spark.createDataFrame(CODES, "code string, family string, in_catalog boolean")


def _awards(spark, rows):
    return spark.createDataFrame(rows, "anio int, mrun string, beneficio_beca_fscu string")


def test_rollup_cases(spark, codes):
    rows = [(2024, "1", "GRATUIDAD"), (2024, "1", " bbic "), (2024, "1", "BBIC"),
            (2024, "2", "FSCU"), (2024, "2", "RETTIG"),
            (2024, "3", "RETTIG"), (2024, "3", "BSA"),
            (2024, "4", "BSA"),
            (2024, "5", "ZZZ"),
            (2024, "6", None), (2024, "6", ""),
            (2024, " 7 ", "bnm  i"), (2024, "\t", "FSCU")]
    r = {x.mrun: x for x in cohort.award_rollup(_awards(spark, rows), codes).collect()}
    assert r["1"].beneficios_validos == "BBIC|GRATUIDAD" and r["1"].tipo_beneficio == "GRATUIDAD"
    assert r["2"].beneficios_validos == "FSCU|RETTIG" and r["2"].tipo_beneficio == "FSCU"
    assert r["3"].beneficios_validos == "RETTIG" and r["3"].tipo_beneficio == "BECA"
    assert r["4"].tipo_beneficio == "BENEFICIO_DESCONOCIDO" and r["4"].tiene_valido == 0
    assert r["5"].tipo_beneficio == "BENEFICIO_DESCONOCIDO"
    assert "6" not in r  # only empty or null codes: no roll-up row
    assert r["7"].beneficios_asignados_raw == "BNM  I" and r["7"].tiene_valido == 0  # inner spaces count
    assert "" not in r and "\t" not in r


def test_staging_labels(spark, codes):
    apps = spark.createDataFrame(
        [(2024, "1", "FUAS", "600", "1", None, "2", "1", "0", "19.0", "1", None, "2005-01-01", "Región", "X"),
         (2024, "4", "FUAS", "587,5", "2", None, "3", "2", "0", "", "1", None, "2005-01-01", None, None),
         (2024, "8", "FUAS", " 650 ", "3", None, "1", "1", "0", "20", "1", "01/01/2004", None, None, None),
         (2024, "9", "fuas", "650", "3", None, "1", "1", "0", "20", "1", None, "2005-01-01", None, None),
         (2024, "  ", "FUAS", "650", "3", None, "1", "1", "0", "20", "1", None, "2005-01-01", None, None)],
        "anio int, mrun string, proceso string, nem string, quintil_se4 string, decil_se4 string, cod_depe string, "
        "genero string, nacionalidad string, edad string, etnia string, fec_nac_alu string, fec_nac string, "
        "nombre_region string, nombre_comuna string")
    aw = _awards(spark, [(2024, "1", "GRATUIDAD"), (2024, "4", "BSA"), (2023, "8", "FSCU")])
    st = {r.mrun: r for r in cohort.cohort_staging(apps, aw, codes).collect()}
    assert set(st) == {"1", "4", "8"}  # exact track; blank key set aside
    assert st["1"].obtuvo_beneficio_raw == 1 and st["1"].edad == 19 and st["1"].nem == 600.0
    assert st["4"].obtuvo_beneficio_raw is None and st["4"].solo_desconocido == 1 and st["4"].nem is None
    assert st["8"].obtuvo_beneficio_raw == 0 and st["8"].tipo_beneficio == "SIN_BENEFICIO"  # other year
    assert st["8"].fec_nac == "01/01/2004" and st["8"].nem == 650.0


def test_duplicate_keys_stop_the_year(spark, codes):
    apps = spark.createDataFrame(
        [(2023, "1", "FUAS", "600", "1", "1", "1", "0", "2005-01-01"),
         (2023, " 1", "FUAS", "600", "1", "1", "1", "0", "2005-01-01"),
         (2024, "1", "FUAS", "600", "1", "1", "1", "0", "2005-01-01"),
         (2024, "1", "BECAS DE REPARACION", "600", "1", "1", "1", "0", "2005-01-01")],
        "anio int, mrun string, proceso string, nem string, quintil_se4 string, cod_depe string, genero string, "
        "nacionalidad string, fec_nac string")
    aw = _awards(spark, [(2024, "1", "FSCU")])
    years = {r.anio for r in cohort.cohort_staging(apps, aw, codes).collect()}
    assert years == {2024}


def test_odd_tables_build(spark, data_root):
    odd = f"{data_root}/odd"
    st = cohort_jobs.build_cohort_staging(spark, odd)
    keys = st.groupBy("anio", "mrun").count().where(F.col("count") > 1).count()
    assert keys == 0
    rows = duck(odd).execute(reference_sql.sql("build_cohort_staging")).fetchall()
    assert_same_rows(st, rows)
