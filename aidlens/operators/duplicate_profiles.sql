-- Analytic rows repeating an identical earlier row, per year.
WITH a AS ({{build_analytic_layer}})
SELECT anio_proceso, sum(c) AS rows, count(*) AS distinct_rows, sum(c) - count(*) AS duplicate_rows
FROM (SELECT *, count(*) AS c FROM a GROUP BY ALL) GROUP BY anio_proceso
