-- Per year and column of the analytic layer: type, nulls, exact distinct count and small domain.
WITH a AS ({{build_analytic_layer}}),
cells AS (
  SELECT anio_proceso, 'nem' AS "column", 'double' AS data_type, CAST(nem AS VARCHAR) AS txt, CAST(nem AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'quintil_se4' AS "column", 'int' AS data_type, CAST(quintil_se4 AS VARCHAR) AS txt, CAST(quintil_se4 AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'cod_depe' AS "column", 'int' AS data_type, CAST(cod_depe AS VARCHAR) AS txt, CAST(cod_depe AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'edad' AS "column", 'int' AS data_type, CAST(edad AS VARCHAR) AS txt, CAST(edad AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'genero' AS "column", 'int' AS data_type, CAST(genero AS VARCHAR) AS txt, CAST(genero AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'nacionalidad' AS "column", 'int' AS data_type, CAST(nacionalidad AS VARCHAR) AS txt, CAST(nacionalidad AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'etnia' AS "column", 'int' AS data_type, CAST(etnia AS VARCHAR) AS txt, CAST(etnia AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'obtuvo_beneficio' AS "column", 'int' AS data_type, CAST(obtuvo_beneficio AS VARCHAR) AS txt, CAST(obtuvo_beneficio AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'tipo_beneficio' AS "column", 'string' AS data_type, CAST(tipo_beneficio AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'beneficios_validos' AS "column", 'string' AS data_type, CAST(beneficios_validos AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'beneficios_asignados_raw' AS "column", 'string' AS data_type, CAST(beneficios_asignados_raw AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'tiene_gratuidad' AS "column", 'int' AS data_type, CAST(tiene_gratuidad AS VARCHAR) AS txt, CAST(tiene_gratuidad AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'tiene_beca' AS "column", 'int' AS data_type, CAST(tiene_beca AS VARCHAR) AS txt, CAST(tiene_beca AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'tiene_fscu' AS "column", 'int' AS data_type, CAST(tiene_fscu AS VARCHAR) AS txt, CAST(tiene_fscu AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'tiene_otro' AS "column", 'int' AS data_type, CAST(tiene_otro AS VARCHAR) AS txt, CAST(tiene_otro AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'nombre_region' AS "column", 'string' AS data_type, CAST(nombre_region AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM a
  UNION ALL
  SELECT anio_proceso, 'nombre_comuna' AS "column", 'string' AS data_type, CAST(nombre_comuna AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM a
),
d AS (SELECT DISTINCT anio_proceso, "column", txt, num FROM cells WHERE txt IS NOT NULL),
dom AS (
  SELECT anio_proceso, "column", count(*) AS distinct_values,
         string_agg(txt, '|' ORDER BY num NULLS LAST, txt) AS domain_all
  FROM d GROUP BY ALL
),
s AS (
  SELECT anio_proceso, "column", any_value(data_type) AS data_type, count(*) AS rows,
         count(*) FILTER (WHERE txt IS NULL) AS nulls
  FROM cells GROUP BY ALL
)
SELECT s.anio_proceso, s."column", s.rows, s.data_type, s.nulls, coalesce(dom.distinct_values, 0) AS distinct_values,
       CASE WHEN coalesce(dom.distinct_values, 0) <= 20 THEN coalesce(dom.domain_all, '') END AS domain
FROM s LEFT JOIN dom USING (anio_proceso, "column")
