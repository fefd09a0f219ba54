-- Award-type mix of FUAS applicants per year.
WITH staging AS ({{build_cohort_staging}})
SELECT anio, tipo_beneficio, count(*) AS applicants,
       round(count(*) / sum(count(*)) OVER (PARTITION BY anio), 6) AS share,
       count(*) FILTER (WHERE tiene_gratuidad = 1) AS with_gratuidad,
       count(*) FILTER (WHERE tiene_fscu = 1) AS with_fscu,
       count(*) FILTER (WHERE tiene_beca = 1) AS with_beca
FROM staging GROUP BY anio, tipo_beneficio
