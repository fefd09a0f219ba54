-- Benefit rate by year and income quintile over resolved staging rows.
WITH staging AS ({{build_cohort_staging}})
SELECT anio, quintil_se4, count(*) AS applicants, sum(obtuvo_beneficio_raw) AS beneficiaries,
       round(sum(obtuvo_beneficio_raw) / count(*), 4) AS rate
FROM staging WHERE obtuvo_beneficio_raw IS NOT NULL AND quintil_se4 IS NOT NULL
GROUP BY anio, quintil_se4
