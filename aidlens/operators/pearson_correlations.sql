-- Pearson correlation of every ordered pair over its pairwise-complete rows, per year.
WITH a AS ({{build_analytic_layer}}),
p AS (
  SELECT anio_proceso, 'nem' AS var_a, 'nem' AS var_b, CAST(nem AS DOUBLE) AS x, CAST(nem AS DOUBLE) AS y FROM a
  WHERE nem IS NOT NULL AND nem IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'nem' AS var_a, 'edad' AS var_b, CAST(nem AS DOUBLE) AS x, CAST(edad AS DOUBLE) AS y FROM a
  WHERE nem IS NOT NULL AND edad IS NOT NULL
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
  SELECT anio_proceso, 'edad' AS var_a, 'obtuvo_beneficio' AS var_b, CAST(edad AS DOUBLE) AS x, CAST(obtuvo_beneficio AS DOUBLE) AS y FROM a
  WHERE edad IS NOT NULL AND obtuvo_beneficio IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'obtuvo_beneficio' AS var_a, 'nem' AS var_b, CAST(obtuvo_beneficio AS DOUBLE) AS x, CAST(nem AS DOUBLE) AS y FROM a
  WHERE obtuvo_beneficio IS NOT NULL AND nem IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'obtuvo_beneficio' AS var_a, 'edad' AS var_b, CAST(obtuvo_beneficio AS DOUBLE) AS x, CAST(edad AS DOUBLE) AS y FROM a
  WHERE obtuvo_beneficio IS NOT NULL AND edad IS NOT NULL
  UNION ALL
  SELECT anio_proceso, 'obtuvo_beneficio' AS var_a, 'obtuvo_beneficio' AS var_b, CAST(obtuvo_beneficio AS DOUBLE) AS x, CAST(obtuvo_beneficio AS DOUBLE) AS y FROM a
  WHERE obtuvo_beneficio IS NOT NULL AND obtuvo_beneficio IS NOT NULL
)
SELECT anio_proceso, var_a, var_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0
            THEN round(greatest(-1.0, least(1.0, covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)))), 4) END AS r
FROM p GROUP BY anio_proceso, var_a, var_b
