-- Mean, median and deviation of school score and age per year and label.
WITH a AS ({{build_analytic_layer}}),
long AS (
  SELECT anio_proceso, 'nem' AS "column", obtuvo_beneficio, nem AS v FROM a
  UNION ALL SELECT anio_proceso, 'edad', obtuvo_beneficio, CAST(edad AS DOUBLE) FROM a
)
SELECT anio_proceso, "column", obtuvo_beneficio, count(v) AS n, round(avg(v), 4) AS mean,
       round(quantile_cont(v, 0.5), 4) AS median, round(stddev_samp(v), 4) AS std
FROM long WHERE obtuvo_beneficio IN (0, 1) GROUP BY ALL
