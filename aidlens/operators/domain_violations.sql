-- Analytic values outside their allowed sets, per year and column.
WITH a AS ({{build_analytic_layer}}),
long AS (
  SELECT anio_proceso, 'quintil_se4' AS "column", quintil_se4 AS v, quintil_se4 NOT IN (1, 2, 3, 4, 5) AS bad FROM a
  UNION ALL SELECT anio_proceso, 'genero', genero, genero NOT IN (1, 2) FROM a
  UNION ALL SELECT anio_proceso, 'obtuvo_beneficio', obtuvo_beneficio, obtuvo_beneficio NOT IN (0, 1) FROM a
)
SELECT anio_proceso, "column", count(*) FILTER (WHERE v IS NOT NULL AND bad) AS violations,
       coalesce(array_to_string(list_sort(list_distinct(list(v) FILTER (WHERE v IS NOT NULL AND bad))), ','), '') AS bad_values
FROM long GROUP BY anio_proceso, "column"
