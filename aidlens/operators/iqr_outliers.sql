-- Values outside the 1.5 IQR fences of school score and age, per year.
WITH a AS ({{build_analytic_layer}}),
long AS (
  SELECT anio_proceso, 'nem' AS "column", nem AS v FROM a WHERE nem IS NOT NULL
  UNION ALL SELECT anio_proceso, 'edad', CAST(edad AS DOUBLE) FROM a WHERE edad IS NOT NULL
),
q AS (
  SELECT anio_proceso, "column", count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY ALL
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.anio_proceso, f."column", f.n, round(f.q1, 4) AS q1, round(f.q3, 4) AS q3, round(f.iqr, 4) AS iqr,
       round(f.lower, 4) AS lower, round(f.upper, 4) AS upper,
       count(*) FILTER (WHERE l.v < f.lower OR l.v > f.upper) AS outliers,
       round(count(*) FILTER (WHERE l.v < f.lower OR l.v > f.upper) / f.n, 6) AS outlier_share
FROM f JOIN long l ON l.anio_proceso = f.anio_proceso AND l."column" = f."column"
GROUP BY f.anio_proceso, f."column", f.n, f.q1, f.q3, f.iqr, f.lower, f.upper
