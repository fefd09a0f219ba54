-- Box-plot statistics of school score and age per year and label.
WITH a AS ({{build_analytic_layer}}),
long AS (
  SELECT anio_proceso, 'nem' AS "column", obtuvo_beneficio, nem AS v FROM a WHERE nem IS NOT NULL
  UNION ALL SELECT anio_proceso, 'edad', obtuvo_beneficio, CAST(edad AS DOUBLE) FROM a WHERE edad IS NOT NULL
),
q AS (
  SELECT anio_proceso, "column", obtuvo_beneficio, count(*) AS n, quantile_cont(v, 0.25) AS q1,
         quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY ALL
),
w AS (
  SELECT q.*, min(l.v) FILTER (WHERE l.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS wl,
         max(l.v) FILTER (WHERE l.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS wh
  FROM q JOIN long l USING (anio_proceso, "column", obtuvo_beneficio)
  GROUP BY ALL
)
SELECT w.anio_proceso, w."column", w.obtuvo_beneficio, w.n, round(w.q1, 4) AS q1, round(w.median, 4) AS median,
       round(w.q3, 4) AS q3, round(w.wl, 4) AS whisker_low, round(w.wh, 4) AS whisker_high,
       count(*) FILTER (WHERE l.v < w.wl OR l.v > w.wh) AS fliers
FROM w JOIN long l USING (anio_proceso, "column", obtuvo_beneficio)
GROUP BY w.anio_proceso, w."column", w.obtuvo_beneficio, w.n, w.q1, w.median, w.q3, w.wl, w.wh
