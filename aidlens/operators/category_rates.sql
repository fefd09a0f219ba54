-- Size, share, benefit rate and rare flag of each category per year and predictor.
WITH a AS ({{build_analytic_layer}}),
long AS (
  SELECT anio_proceso, 'quintil_se4' AS "column", CAST(quintil_se4 AS VARCHAR) AS v, obtuvo_beneficio AS y FROM a
  UNION ALL SELECT anio_proceso, 'cod_depe', CAST(cod_depe AS VARCHAR), obtuvo_beneficio FROM a
  UNION ALL SELECT anio_proceso, 'genero', CAST(genero AS VARCHAR), obtuvo_beneficio FROM a
  UNION ALL SELECT anio_proceso, 'nacionalidad', CAST(nacionalidad AS VARCHAR), obtuvo_beneficio FROM a
  UNION ALL SELECT anio_proceso, 'etnia', CAST(etnia AS VARCHAR), obtuvo_beneficio FROM a
),
g AS (SELECT anio_proceso, "column", v, count(*) AS n, avg(y) AS r FROM long GROUP BY ALL)
SELECT anio_proceso, "column", coalesce(v, 'NULL') AS value, n AS count,
       round(n / sum(n) OVER (PARTITION BY anio_proceso, "column"), 6) AS share,
       CASE WHEN v IS NOT NULL THEN round(r, 4) END AS positive_rate,
       n / sum(n) OVER (PARTITION BY anio_proceso, "column") < 0.01 AS rare
FROM g
