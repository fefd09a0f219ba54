-- Rates per year by gender, income quintile and age band over resolved rows.
WITH staging AS ({{build_cohort_staging}}),
long AS (
  SELECT anio, obtuvo_beneficio_raw AS y, 'genero' AS dimension, CAST(genero AS VARCHAR) AS categoria FROM staging
  UNION ALL
  SELECT anio, obtuvo_beneficio_raw, 'quintil', CAST(quintil_se4 AS VARCHAR) FROM staging
  UNION ALL
  SELECT anio, obtuvo_beneficio_raw, 'tramo_edad',
         CASE WHEN edad < 18 THEN '<18' WHEN edad < 20 THEN '18-19' WHEN edad < 25 THEN '20-24'
              WHEN edad < 30 THEN '25-29' WHEN edad < 40 THEN '30-39' WHEN edad >= 40 THEN '40+' END FROM staging
)
SELECT anio, dimension, categoria, count(*) AS casos, count(*) FILTER (WHERE y = 1) AS beneficiarios,
       round(100.0 * count(*) FILTER (WHERE y = 1) / count(*), 2) AS tasa_beneficio_pct
FROM long WHERE y IS NOT NULL AND categoria IS NOT NULL
GROUP BY anio, dimension, categoria
