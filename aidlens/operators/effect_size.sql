-- Cohen's d between recipients and non-recipients on school score and age, per year.
WITH a AS ({{build_analytic_layer}}),
long AS (
  SELECT anio_proceso, 'nem' AS "column", nem AS v, obtuvo_beneficio AS y FROM a
  UNION ALL SELECT anio_proceso, 'edad', CAST(edad AS DOUBLE), obtuvo_beneficio FROM a
),
g AS (
  SELECT anio_proceso, "column", count(v) FILTER (WHERE y = 1) AS n1, count(v) FILTER (WHERE y = 0) AS n0,
         avg(v) FILTER (WHERE y = 1) AS m1, avg(v) FILTER (WHERE y = 0) AS m0,
         var_samp(v) FILTER (WHERE y = 1) AS s1, var_samp(v) FILTER (WHERE y = 0) AS s0
  FROM long WHERE v IS NOT NULL GROUP BY ALL
),
p AS (
  SELECT *, CASE WHEN n1 + n0 >= 3 AND n1 >= 2 AND n0 >= 2
                 THEN sqrt(((n1 - 1) * s1 + (n0 - 1) * s0) / (n1 + n0 - 2)) END AS pooled
  FROM g
)
SELECT anio_proceso, "column", n1, n0, round(m1, 4) AS mean1, round(m0, 4) AS mean0, round(pooled, 4) AS pooled_sd,
       round(CASE WHEN pooled > 0 THEN (m1 - m0) / pooled ELSE 0 END, 4) AS cohen_d
FROM p
