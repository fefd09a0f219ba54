-- Applicants, resolved cases, beneficiaries and benefit rate per year.
WITH staging AS ({{build_cohort_staging}})
SELECT anio, count(DISTINCT mrun) AS postulantes_mrun, count(obtuvo_beneficio_raw) AS casos_resueltos,
       count(*) FILTER (WHERE obtuvo_beneficio_raw = 1) AS beneficio_valido,
       round(100.0 * count(*) FILTER (WHERE obtuvo_beneficio_raw = 1) / nullif(count(obtuvo_beneficio_raw), 0), 2)
         AS tasa_beneficio_pct
FROM staging GROUP BY anio
