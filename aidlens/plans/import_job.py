"""Imports raw yearly extract files into the tables that all other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidlens.sources.extract_files import import_extract_files

APPLICANT_COLUMNS = ["mrun", "proceso", "nem", "quintil_se4", "decil_se4", "cod_depe", "genero", "nacionalidad", "edad",
                     "etnia", "fec_nac", "nombre_region", "nombre_comuna"]
AWARD_COLUMNS = ["mrun", "beneficio_beca_fscu", "tipo_alumno", "quintil_ingreso", "decil_dfe"]
# Up to 2024 the birth date has another title.
ALIASES = {"fec_nac_alu": "fec_nac"}


def import_extracts(spark: SparkSession, applicant_files: list[str], award_files: list[str], out_dir: str) -> DataFrame:
    """Write ``out_dir``/applications and ``out_dir``/awards by year, and return the applicants.

    The year comes from each file's name.  A file that can't be decoded cleanly stops the import."""
    import_extract_files(spark, award_files, AWARD_COLUMNS, f"{out_dir}/awards")
    return import_extract_files(spark, applicant_files, APPLICANT_COLUMNS, f"{out_dir}/applications", ALIASES)
