-- PSI of categorical features between 2024 and 2025 staging rows, NULL a category.
WITH staging AS ({{build_cohort_staging}}),
long AS (
  SELECT anio, 'quintil_se4' AS feature, quintil_se4 AS v FROM staging
  UNION ALL SELECT anio, 'cod_depe', cod_depe FROM staging
  UNION ALL SELECT anio, 'genero', genero FROM staging
  UNION ALL SELECT anio, 'nacionalidad', nacionalidad FROM staging
  UNION ALL SELECT anio, 'etnia', etnia FROM staging
),
c AS (
  SELECT feature, v, count(*) FILTER (WHERE anio = 2024) AS bn, count(*) FILTER (WHERE anio = 2025) AS cn
  FROM long WHERE anio IN (2024, 2025) GROUP BY feature, v
),
s AS (
  SELECT *, greatest(bn / sum(bn) OVER (PARTITION BY feature), 1e-6) AS bs0,
         greatest(cn / sum(cn) OVER (PARTITION BY feature), 1e-6) AS cs0
  FROM c
),
n AS (
  SELECT *, bs0 / sum(bs0) OVER (PARTITION BY feature) AS bs, cs0 / sum(cs0) OVER (PARTITION BY feature) AS cs FROM s
)
SELECT feature, 2024 AS baseline_year, 2025 AS current_year, CAST(count(*) AS INTEGER) AS categories,
       sum((cs - bs) * ln(cs / bs)) AS psi
FROM n GROUP BY feature
