-- Spearman rank correlation of every ordered pair: mid-ranks over the pair's complete rows.
WITH a AS ({{build_analytic_layer}}),
p AS (
  SELECT anio_proceso, 'nem' AS var_a, 'nem' AS var_b, CAST(nem AS DOUBLE) AS x, CAST(nem AS DOUBLE) AS y FROM a
  WHERE nem IS NOT NULL AND nem IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'nem' AS var_a, 'edad' AS var_b, CAST(nem AS DOUBLE) AS x, CAST(edad AS DOUBLE) AS y FROM a
  WHERE nem IS NOT NULL AND edad IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'nem' AS var_a, 'quintil_se4' AS var_b, CAST(nem AS DOUBLE) AS x, CAST(quintil_se4 AS DOUBLE) AS y FROM a
  WHERE nem IS NOT NULL AND quintil_se4 IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'nem' AS var_a, 'obtuvo_beneficio' AS var_b, CAST(nem AS DOUBLE) AS x, CAST(obtuvo_beneficio AS DOUBLE) AS y FROM a
  WHERE nem IS NOT NULL AND obtuvo_beneficio IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'edad' AS var_a, 'nem' AS var_b, CAST(edad AS DOUBLE) AS x, CAST(nem AS DOUBLE) AS y FROM a
  WHERE edad IS NOT NULL AND nem IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'edad' AS var_a, 'edad' AS var_b, CAST(edad AS DOUBLE) AS x, CAST(edad AS DOUBLE) AS y FROM a
  WHERE edad IS NOT NULL AND edad IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'edad' AS var_a, 'quintil_se4' AS var_b, CAST(edad AS DOUBLE) AS x, CAST(quintil_se4 AS DOUBLE) AS y FROM a
  WHERE edad IS NOT NULL AND quintil_se4 IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'edad' AS var_a, 'obtuvo_beneficio' AS var_b, CAST(edad AS DOUBLE) AS x, CAST(obtuvo_beneficio AS DOUBLE) AS y FROM a
  WHERE edad IS NOT NULL AND obtuvo_beneficio IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'quintil_se4' AS var_a, 'nem' AS var_b, CAST(quintil_se4 AS DOUBLE) AS x, CAST(nem AS DOUBLE) AS y FROM a
  WHERE quintil_se4 IS NOT NULL AND nem IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'quintil_se4' AS var_a, 'edad' AS var_b, CAST(quintil_se4 AS DOUBLE) AS x, CAST(edad AS DOUBLE) AS y FROM a
  WHERE quintil_se4 IS NOT NULL AND edad IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'quintil_se4' AS var_a, 'quintil_se4' AS var_b, CAST(quintil_se4 AS DOUBLE) AS x, CAST(quintil_se4 AS DOUBLE) AS y FROM a
  WHERE quintil_se4 IS NOT NULL AND quintil_se4 IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'quintil_se4' AS var_a, 'obtuvo_beneficio' AS var_b, CAST(quintil_se4 AS DOUBLE) AS x, CAST(obtuvo_beneficio AS DOUBLE) AS y FROM a
  WHERE quintil_se4 IS NOT NULL AND obtuvo_beneficio IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'obtuvo_beneficio' AS var_a, 'nem' AS var_b, CAST(obtuvo_beneficio AS DOUBLE) AS x, CAST(nem AS DOUBLE) AS y FROM a
  WHERE obtuvo_beneficio IS NOT NULL AND nem IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'obtuvo_beneficio' AS var_a, 'edad' AS var_b, CAST(obtuvo_beneficio AS DOUBLE) AS x, CAST(edad AS DOUBLE) AS y FROM a
  WHERE obtuvo_beneficio IS NOT NULL AND edad IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'obtuvo_beneficio' AS var_a, 'quintil_se4' AS var_b, CAST(obtuvo_beneficio AS DOUBLE) AS x, CAST(quintil_se4 AS DOUBLE) AS y FROM a
  WHERE obtuvo_beneficio IS NOT NULL AND quintil_se4 IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'obtuvo_beneficio' AS var_a, 'obtuvo_beneficio' AS var_b, CAST(obtuvo_beneficio AS DOUBLE) AS x, CAST(obtuvo_beneficio AS DOUBLE) AS y FROM a
  WHERE obtuvo_beneficio IS NOT NULL AND obtuvo_beneficio IS NOT NULL
),
r AS (
  SELECT anio_proceso, var_a, var_b,
         (rank() OVER (PARTITION BY anio_proceso, var_a, var_b ORDER BY x)
          + count(*) OVER (PARTITION BY anio_proceso, var_a, var_b, x) - 1
          + rank() OVER (PARTITION BY anio_proceso, var_a, var_b ORDER BY x)) / 2.0 AS rx,
         (rank() OVER (PARTITION BY anio_proceso, var_a, var_b ORDER BY y)
          + count(*) OVER (PARTITION BY anio_proceso, var_a, var_b, y) - 1
          + rank() OVER (PARTITION BY anio_proceso, var_a, var_b ORDER BY y)) / 2.0 AS ry
  FROM p
)
SELECT anio_proceso, var_a, var_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(rx) > 0 AND var_samp(ry) > 0
            THEN round(greatest(-1.0, least(1.0, covar_samp(rx, ry) / sqrt(var_samp(rx) * var_samp(ry)))), 4) END AS rho
FROM r GROUP BY anio_proceso, var_a, var_b
