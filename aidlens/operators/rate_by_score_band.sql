-- Benefit rate per left-closed school-score band per year; empty bands omitted.
WITH a AS ({{build_analytic_layer}}),
b AS (
  SELECT anio_proceso, obtuvo_beneficio AS y,
         CASE WHEN nem >= 0 AND nem < 400 THEN 0 WHEN nem >= 400 AND nem < 450 THEN 400
              WHEN nem >= 450 AND nem < 500 THEN 450 WHEN nem >= 500 AND nem < 550 THEN 500
              WHEN nem >= 550 AND nem < 600 THEN 550 WHEN nem >= 600 AND nem < 650 THEN 600
              WHEN nem >= 650 AND nem < 700 THEN 650 WHEN nem >= 700 AND nem < 750 THEN 700
              WHEN nem >= 750 AND nem < 1000 THEN 750 END AS lo
  FROM a
)
SELECT anio_proceso, CAST(lo AS DOUBLE) AS band_low,
       CAST(CASE lo WHEN 0 THEN 400 WHEN 750 THEN 1000 ELSE lo + 50 END AS DOUBLE) AS band_high,
       count(*) AS n, round(avg(y), 4) AS positive_rate
FROM b WHERE lo IS NOT NULL GROUP BY ALL
