"""Data contracts, gates and quality operators on small hand-built extracts."""

import hashlib

from aidlens.operators import contracts, quality

APP_SCHEMA = ("anio int, mrun string, proceso string, nem string, quintil_se4 string, cod_depe string, "
              "genero string, nacionalidad string, fec_nac string, fec_nac_alu string")
GOOD = [(2024, "1", "FUAS", "600", "1", "2", "1", "0", "2005-01-01", None),
        (2024, "2", "FUAS", "650", "2", "3", "2", "0", "2004-01-01", None)]


def _checks(df):
    return {(r.anio, r.check): r for r in contracts.applicant_contract_check(df).collect()}


def test_valid_extract_has_no_errors(spark):
    c = _checks(spark.createDataFrame(GOOD, APP_SCHEMA))
    assert not any(r.failed for (y, k), r in c.items() if r.severity == "error")


def test_missing_column_and_birth_date(spark):
    df = spark.createDataFrame(GOOD, APP_SCHEMA).drop("nem").drop("fec_nac")
    c = _checks(df.withColumn("fec_nac_alu", df["mrun"].cast("string").substr(0, 0).cast("string")))
    assert c[(2024, "missing_columns")].failed and c[(2024, "missing_columns")].detail == "nem"
    df2 = spark.createDataFrame(GOOD, APP_SCHEMA).drop("fec_nac", "fec_nac_alu")
    assert _checks(df2)[(2024, "missing_birth_date_column")].failed


def test_invalid_domain_and_warnings(spark):
    rows = GOOD + [(2024, "2", "FUAS", "900", "9", "2.5", "1", "0", "2005-01-01", None),
                   (2024, None, "FUAS", "500", "1", "1", "1", "0", "2005-01-01", None)]
    c = _checks(spark.createDataFrame(rows, APP_SCHEMA))
    assert c[(2024, "invalid_domain")]["count"] == 1
    assert c[(2024, "invalid_domain")].detail == "cod_depe=2.5,quintil_se4=9"
    assert c[(2024, "nem_out_of_range")]["count"] == 1
    assert c[(2024, "null_keys")]["count"] == 1
    assert c[(2024, "duplicate_keys")]["count"] == 1


def test_duplicate_gate_ignores_other_tracks(spark):
    rows = GOOD + [(2024, "1", "BECAS DE REPARACION", "600", "1", "2", "1", "0", "x", None)]
    g = contracts.duplicate_key_gate(spark.createDataFrame(rows, APP_SCHEMA)).collect()[0]
    assert g.passed and g.fuas_rows == 2


def test_award_contract(spark):
    df = spark.createDataFrame([(2024, "1", "GRATUIDAD"), (2024, " ", "BGM"), (2024, "3", "  ")],
                               "anio int, mrun string, beneficio_beca_fscu string")
    c = {r.check: r for r in contracts.award_contract_check(df).collect()}
    assert not c["missing_columns"].failed and c["null_keys"]["count"] == 1 and c["null_codes"]["count"] == 1


def test_audited_cast(spark):
    df = spark.createDataFrame([(2024, "587,5", "19.0"), (2024, " 511 ", "19.5"), (2024, "NA", ""),
                                (2024, "1d", None), (2024, "Infinity", " 20 ")],
                               "anio int, nem string, edad string")
    r = {x.column: x for x in quality.audited_numeric_cast(df, ("nem", "edad")).collect()}
    assert (r["nem"].present, r["nem"].parsed) == (4, 1)
    assert (r["edad"].present, r["edad"].parsed) == (3, 2)


def test_birth_dates(spark):
    df = spark.createDataFrame([(2024, "1", None, "31/12/2004"), (2025, "2", "2005-02-30", None),
                                (2025, "3", " 2005-02-28 ", "01/01/2000"), (2025, "4", None, None)],
                               "anio int, mrun string, fec_nac string, fec_nac_alu string")
    r = {x.mrun: x for x in quality.align_birth_date_columns(df).collect()}
    assert str(r["1"].birth_date) == "2004-12-31" and r["1"].source_column == "fec_nac_alu"
    assert r["2"].birth_date is None and r["2"].source_column == "fec_nac"
    assert str(r["3"].birth_date) == "2005-02-28"
    assert r["4"].source_column is None


def test_fingerprint_is_order_independent_and_exact(spark):
    rows = [(2024, "1", None), (2024, "2", "x")]
    a = spark.createDataFrame(rows, "anio int, mrun string, v string")
    b = spark.createDataFrame(list(reversed(rows)), "anio int, mrun string, v string").repartition(3)
    fa = quality.dataset_fingerprint({"t": a}).collect()[0]
    fb = quality.dataset_fingerprint({"t": b}).collect()[0]
    assert fa.fingerprint == fb.fingerprint and fa.rows == 2
    hashes = sorted(hashlib.sha256("\u001f".join(["2024" if i == 0 else (v if v is not None else "\u0000")
                                                   for i, v in enumerate(r)]).encode()).hexdigest() for r in rows)
    assert fa.fingerprint == hashlib.sha256("\n".join(hashes).encode()).hexdigest()


def test_implausible_rule_keeps_nulls(spark):
    df = spark.createDataFrame([(100.0, 14), (None, None), (750.0, 95), (500.0, 20)], "nem double, edad int")
    r = quality.implausible_value_rule(df).collect()
    assert (r[0].nem_clipped, r[0].edad_clipped, r[0].nem_implausible, r[0].edad_implausible) == (300.0, 15, 1, 1)
    assert (r[1].nem_clipped, r[1].edad_clipped, r[1].nem_implausible) == (None, None, 0)
    assert (r[2].nem_clipped, r[2].edad_clipped) == (700.0, 90)
    assert (r[3].nem_implausible, r[3].edad_implausible) == (0, 0)


def test_mojibake_audit(spark):
    # Mis-decoded place names below are made up for the test.
    df = spark.createDataFrame([(2024, "FUAS", "RegiÃ³n de X", "Ñuñoa"), (2024, "FUAS", "Región de Y", None),
                                (2024, "FUAS", "Región", None)],
                               "anio int, proceso string, nombre_region string, nombre_comuna string")
    r = {x.column: x for x in quality.mojibake_audit(df).collect()}
    assert r["nombre_region"].bad_sign_rows == 1 and r["nombre_region"].known_word_rows == 1
    assert r["nombre_comuna"].known_word_rows == 1 and not r["proceso"].suspect
