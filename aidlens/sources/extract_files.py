"""Raw yearly extract files: ';'-separated text of unknown encoding, read in parallel.

A file is split into lines wherever Spark cuts it.  A quoted value may hold line breaks, so whether a line begins a
new record depends on all quotes before it in the file: these are counted for each part of the file, summed up over
the parts, and then within each.  Values that hold quotes must be quoted and their quotes doubled.

A file's encoding is the first of utf-8-sig, utf-8, cp1252 and latin-1 that decodes every byte and does not turn the
UTF-8 bytes of 'Región' into 'RegiÃ³n'.  Columns are found by their names in the header, so their order in a file
doesn't matter."""

from __future__ import annotations

import csv
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.session import work_dir

# Bytes that cp1252 leaves undefined.
CP1252_UNDEFINED = ["81", "8D", "8F", "90", "9D"]
# 'Región' as UTF-8 bytes (read by a single-byte encoding it shows as 'RegiÃ³n') and as
# single-byte bytes (cp1252 and latin-1 agree), in hex.
PROBE_UTF8_HEX = "52656769C3B36E"
PROBE_SINGLE_HEX = "52656769F36E"
BOM = "﻿"
# How cp1252 differs from latin-1: most bytes from 80 to 9F (hex) are printable characters.
_C1 = [b for b in range(0x80, 0xA0) if f"{b:02X}" not in CP1252_UNDEFINED]
CP1252_TABLE = ("".join(map(chr, _C1)), bytes(_C1).decode("cp1252"))
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "multiLine": "true"}
YEAR_IN_NAME = r"(\d{4})[^/\d]*$"


def extract_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every line of the files with its place: path, part, line.

    They are written to a table, because Spark may cut the files differently when it reads them again."""
    path = work_dir(spark, f"extract-lines-{uuid.uuid4().hex}")
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"), "value",
        ((F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))) % 2).alias("odd"))
    lines.write.parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def file_encodings(lines: DataFrame) -> DataFrame:
    """One row per file: its encoding (NULL when none fits), its header line and that line's number, and how many
    lines hold an odd number of quotes."""
    raw = F.hex(F.col("value").cast("binary"))
    undefined = "^(..)*(" + "|".join(CP1252_UNDEFINED) + ")"
    per = lines.groupBy("path").agg(
        F.bool_and(F.is_valid_utf8("value")).alias("_utf8"),
        F.bool_or(raw.contains(PROBE_UTF8_HEX)).alias("_utf8_word"),
        F.bool_or(raw.contains(PROBE_SINGLE_HEX)).alias("_single_word"),
        F.bool_or(raw.rlike(undefined)).alias("_undef"),
        F.min(F.struct("part", "line", "value")).alias("_first"), F.sum("odd").alias("odd"))
    # A single-byte reading turns UTF-8 'Región' into 'RegiÃ³n'; a file that also holds the
    # word in single-byte form was written single-byte, and its 'RegiÃ³n' is literal text.
    probe = F.col("_utf8_word") & ~F.col("_single_word")
    encoding = (F.when(F.col("_utf8"), "utf-8-sig").when(~probe & ~F.col("_undef"), "cp1252").when(~probe, "latin-1"))
    return per.select("path", encoding.alias("encoding"), F.col("_first.value").alias("header"),
                      F.col("_first.line").alias("header_line"), "odd")


def records(lines: DataFrame) -> DataFrame:
    """Whole records (path, value) from lines: those that a quoted line break has parted are put together again."""
    parts = lines.groupBy("path", "part").agg(F.sum("odd").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.sum("odd").over(Window.partitionBy("path", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, -1))
    counted = lines.join(parts.select("path", "part", F.coalesce(before, F.lit(0)).alias("_before")), ["path", "part"])
    # After an odd number of quotes, a line goes on with the value that an earlier one has opened.
    seen = counted.withColumn("_seen", F.col("_before") + F.coalesce(earlier, F.lit(0)))
    broken = (F.col("_seen") % 2 == 1) | (F.col("odd") == 1)
    value = F.col("_seen") + F.when(F.col("_seen") % 2 == 0, 1).otherwise(0)
    joined = (seen.where(broken).groupBy("path", value.alias("_value"))
              .agg(F.sort_array(F.collect_list(F.struct("part", "line", "value"))).alias("_lines"))
              .select("path", F.array_join("_lines.value", "\n").alias("value")))
    return seen.where(~broken).select("path", "value").unionByName(joined)


def decoded(value: Column, encoding: str) -> Column:
    if encoding == "utf-8-sig":
        return value
    text = F.decode(value.cast("binary"), "ISO-8859-1")
    return F.translate(text, *CP1252_TABLE) if encoding == "cp1252" else text


def header_names(line: str) -> list[str]:
    """Column names of a header line, without byte-order mark and surrounding spaces, in lower case."""
    return [name.strip().lower() for name in next(csv.reader([line.replace(BOM, "").strip()], delimiter=";"), [])]


def _rows(lines: DataFrame, files: list[Row], columns: list[str], aliases: dict[str, str]) -> DataFrame:
    """Rows of files that share encoding and header."""
    names = header_names(files[0]["header"])
    names = [aliases.get(n, n) if aliases.get(n) not in names else n for n in names]
    whole = lines.where(F.col("path").isin([f["path"] for f in files]) & ~F.col("line").isin([f["header_line"] for f in files]))
    if any(f["odd"] for f in files):
        whole = records(whole)
    text = decoded(F.col("value"), files[0]["encoding"])
    if files[0]["header"].endswith("\r"):
        text = F.regexp_replace(text, r"\r\z", "")
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    parsed = whole.where("value not in ('', '\\r')").select("path", F.from_csv(text, schema, CSV_OPTIONS).alias("_r"))
    place = {name: F.nullif(F.col(f"_r.c{i}"), F.lit("")) for i, name in enumerate(names)}
    return parsed.select(*[place.get(c.lower(), F.lit(None).cast("string")).alias(c) for c in columns], F.col("path").alias("_path"))


def read_extract_files(spark: SparkSession, paths: list[str], expected_columns: list[str], year_pattern: str = YEAR_IN_NAME,
                       aliases: dict[str, str] | None = None) -> tuple[DataFrame | None, DataFrame]:
    """The rows of all files that can be read, every value as text, and a report on each file.

    ``expected_columns`` are found by name (``aliases`` maps other names to them); a missing one and empty text are
    NULL.  The report has anio (from the file's name), path, encoding, rows, and whether the header matched.  A file
    that no encoding fits, or that ends within a quoted value, has no encoding and no rows."""
    lines = extract_lines(spark, paths)
    files = file_encodings(lines).collect()  # one row per file
    groups: dict[tuple[str, str], list[Row]] = {}
    for f in files:
        if f["encoding"] and f["odd"] % 2 == 0:
            groups.setdefault((f["encoding"], f["header"]), []).append(f)
    rows = None
    for same in groups.values():
        part = _rows(lines, same, expected_columns, aliases or {})
        rows = part if rows is None else rows.unionByName(part)
    expected = [c.lower() for c in expected_columns]
    report = spark.createDataFrame(
        [(f["path"], f["encoding"] if f["odd"] % 2 == 0 else None, f["encoding"] is not None and header_names(f["header"]) == expected)
         for f in files], "path string, encoding string, header_ok boolean")
    counts = (rows.groupBy(F.col("_path").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
              if rows is not None else spark.createDataFrame([], "path string, rows long"))
    year = F.regexp_extract("path", year_pattern, 1).cast("int")
    out = report.join(counts, "path", "left").select(
        year.alias("anio"), "path", "encoding", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "header_ok")
    if rows is not None:
        rows = rows.withColumn("_anio", F.regexp_extract("_path", year_pattern, 1).cast("int")).drop("_path")
    return rows, out


def import_extract_files(spark: SparkSession, paths: list[str], columns: list[str], out_dir: str,
                         aliases: dict[str, str] | None = None) -> DataFrame:
    """Write the rows of all files to ``out_dir`` by year, and return them.  Stops if a file can't be read cleanly."""
    rows, report = read_extract_files(spark, paths, columns, aliases=aliases)
    unread = [r["path"] for r in report.where("encoding is null").select("path").collect()]
    if unread:
        raise ValueError(f"no encoding decodes these files cleanly, or they end within quotes: {', '.join(sorted(unread))}")
    schema = f"anio int, {', '.join(f'{c} string' for c in columns)}"
    if rows is None:
        return spark.createDataFrame([], schema)
    rows.withColumnRenamed("_anio", "anio").write.partitionBy("anio").parquet(out_dir)
    return spark.read.schema(schema).parquet(out_dir).select("anio", *columns)
