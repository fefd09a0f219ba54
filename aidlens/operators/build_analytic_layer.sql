-- Resolved staging rows with predictors, label and analysis columns; no person key.
WITH staging AS ({{build_cohort_staging}})
SELECT nem, quintil_se4, cod_depe, edad, genero, nacionalidad, etnia, obtuvo_beneficio_raw AS obtuvo_beneficio,
       anio AS anio_proceso, tipo_beneficio, beneficios_validos, beneficios_asignados_raw, tiene_gratuidad, tiene_beca,
       tiene_fscu, tiene_otro, nombre_region, nombre_comuna
FROM staging WHERE obtuvo_beneficio_raw IS NOT NULL
