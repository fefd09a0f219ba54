"""Encoding detection and text reads of raw ';'-separated extracts."""

import os
import tempfile

import pytest

from aidlens.sources import extract_files as X

HEADER = "ANIO;MRUN;NOMBRE_REGION\n"


def _write(folder, name, text, enc):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(text.encode(enc))
    return path


def test_encodings_and_round_trip(spark):
    d = tempfile.mkdtemp(prefix="aidlens-extracts-")
    files = [
        _write(d, "a_2018.csv", HEADER + "2018;1;Región de Ñuble\n2018;2;\n", "utf-8-sig"),
        _write(d, "a_2019.csv", HEADER + "2019;3;Región del Biobío\n", "utf-8"),
        _write(d, "a_2020.csv", HEADER + "2020;4;Región € 5\n2020;5;RegiÃ³n suelta\n", "cp1252"),
        _write(d, "a_2021.csv", HEADER + "2021;6;Región\x81\n", "latin-1"),
    ]
    # Made up for the test: a UTF-8 file broken by one stray byte: only single-byte readings remain, and they
    # would show its UTF-8 'Región' as 'RegiÃ³n', so it is rejected.
    bad = os.path.join(d, "a_2022.csv")
    with open(bad, "wb") as fh:
        fh.write((HEADER + "2022;7;Región\n").encode("utf-8") + b"2022;8;\xff\n")
    rows, report = X.read_extract_files(spark, files + [bad], ["anio", "mrun", "nombre_region"])
    rep = {r.anio: r for r in report.collect()}
    assert rep[2018].encoding == "utf-8-sig" and rep[2018].header_ok and rep[2018].rows == 2
    assert rep[2019].encoding == "utf-8-sig"
    assert rep[2020].encoding == "cp1252"
    assert rep[2021].encoding == "latin-1"
    assert rep[2022].encoding is None and rep[2022].rows == 0
    got = {(r.anio, r.mrun, r.nombre_region) for r in rows.collect()}
    assert ("2018", "1", "Región de Ñuble") in got and ("2018", "2", None) in got
    assert ("2020", "4", "Región € 5") in got and ("2020", "5", "RegiÃ³n suelta") in got
    assert ("2021", "6", "Región\x81") in got


def test_columns_are_found_by_name(spark):
    d = tempfile.mkdtemp(prefix="aidlens-extracts-")
    files = [_write(d, "a_2023.csv", "MRUN;NEM;FEC_NAC_ALU\n1;500;01/02/2003\n", "utf-8"),
             _write(d, "a_2024.csv", "NEM;FEC_NAC;MRUN\n600;2004-02-01;2\n", "utf-8"),
             _write(d, "a_2025.csv", "FEC_NAC;MRUN\n2005-02-01;3\n", "utf-8")]
    rows, report = X.read_extract_files(spark, files, ["mrun", "nem", "fec_nac"], aliases={"fec_nac_alu": "fec_nac"})
    assert {tuple(r)[:3] for r in rows.collect()} == {("1", "500", "01/02/2003"), ("2", "600", "2004-02-01"), ("3", None, "2005-02-01")}
    assert not any(r.header_ok for r in report.collect())


def test_line_breaks_within_values_and_many_parts(spark):
    """Records stay whole wherever the files are cut."""
    d = tempfile.mkdtemp(prefix="aidlens-extracts-")
    made = [(str(i), [None, "plain", " spaced ", "two\nlines", 'say ""x"";\n\n"', "\r\n", "a;b", "é\n"][i % 8]) for i in range(3000)]
    text = "A;B\n" + "".join(f'{a};{"" if b is None else b if b in ("plain", " spaced ") else chr(34) + b.replace(chr(34), chr(34) * 2) + chr(34)}\n'
                             for a, b in made)
    files = [_write(d, "a_2020.csv", text, "utf-8"), _write(d, "a_2021.csv", text, "cp1252"),
             _write(d, "a_2022.csv", "B;A\r\nx;1\r\n\r\n;2\r\n", "utf-8")]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows, report = X.read_extract_files(spark, files, ["a", "b"])
        found = [tuple(r) for r in rows.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(found, key=str) == sorted([(*m, y) for m in made for y in (2020, 2021)] + [("1", "x", 2022), ("2", None, 2022)], key=str)
    assert {r.anio: r.rows for r in report.collect()} == {2020: 3000, 2021: 3000, 2022: 2}


def test_import_stops_on_unreadable_files(spark):
    d = tempfile.mkdtemp(prefix="aidlens-extracts-")
    good = _write(d, "a_2019.csv", "A\n1\n", "utf-8")
    open_quote = _write(d, "a_2020.csv", 'A\n1\n"2\n3\n', "utf-8")
    undecodable = os.path.join(d, "a_2021.csv")
    with open(undecodable, "wb") as fh:  # made up for the test: UTF-8 text with one stray byte
        fh.write("A\nRegión\n".encode() + b"\xff\n")
    for bad in (open_quote, undecodable):
        with pytest.raises(ValueError, match=os.path.basename(bad)):
            X.import_extract_files(spark, [good, bad], ["a"], f"{d}/out")
    assert not os.path.exists(f"{d}/out")
    assert [tuple(r) for r in X.import_extract_files(spark, [good], ["a"], f"{d}/out").collect()] == [(2019, "1")]
