-- Summary statistics of school score and age per year of the analytic layer.
WITH a AS ({{build_analytic_layer}}),
long AS (
  SELECT anio_proceso, 'nem' AS "column", nem AS v FROM a
  UNION ALL SELECT anio_proceso, 'edad', CAST(edad AS DOUBLE) FROM a
)
SELECT anio_proceso, "column", count(v) AS n, round(avg(v), 4) AS mean, round(stddev_samp(v), 4) AS std,
       round(min(v), 4) AS min, round(quantile_cont(v, 0.25), 4) AS q1, round(quantile_cont(v, 0.5), 4) AS median,
       round(quantile_cont(v, 0.75), 4) AS q3, round(max(v), 4) AS max
FROM long GROUP BY anio_proceso, "column"
