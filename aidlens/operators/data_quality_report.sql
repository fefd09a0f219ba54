-- Yearly quality report: row funnel, predictor nulls, cast losses and alarms, one row per metric.
WITH staging AS ({{build_cohort_staging}}),
a AS ({{build_analytic_layer}}),
fuas AS (SELECT * FROM applications WHERE proceso = 'FUAS'),
keyed AS (SELECT * FROM fuas WHERE NULLIF(regexp_replace(mrun, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '') IS NOT NULL),
t AS (
  SELECT anio, 'nem' AS c, regexp_replace(nem, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS s FROM keyed
  UNION ALL
  SELECT anio, 'quintil_se4' AS c, regexp_replace(quintil_se4, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS s FROM keyed
  UNION ALL
  SELECT anio, 'decil_se4' AS c, regexp_replace(decil_se4, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS s FROM keyed
  UNION ALL
  SELECT anio, 'cod_depe' AS c, regexp_replace(cod_depe, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS s FROM keyed
  UNION ALL
  SELECT anio, 'genero' AS c, regexp_replace(genero, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS s FROM keyed
  UNION ALL
  SELECT anio, 'nacionalidad' AS c, regexp_replace(nacionalidad, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS s FROM keyed
  UNION ALL
  SELECT anio, 'edad' AS c, regexp_replace(edad, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS s FROM keyed
  UNION ALL
  SELECT anio, 'etnia' AS c, regexp_replace(etnia, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS s FROM keyed
),
p AS (
  SELECT anio, c, s IS NOT NULL AND s NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') AS present,
         coalesce(regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]+)?'), false)
           AND (c = 'nem' OR CAST(CASE WHEN regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]+)?') THEN s END AS DOUBLE)
                            = floor(CAST(CASE WHEN regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]+)?') THEN s END AS DOUBLE))) AS parsed
  FROM t
),
lost AS (
  SELECT anio,
         count(*) FILTER (WHERE c = 'nem' AND present AND NOT parsed) AS lost_nem,
         count(*) FILTER (WHERE c = 'quintil_se4' AND present AND NOT parsed) AS lost_quintil_se4,
         count(*) FILTER (WHERE c = 'decil_se4' AND present AND NOT parsed) AS lost_decil_se4,
         count(*) FILTER (WHERE c = 'cod_depe' AND present AND NOT parsed) AS lost_cod_depe,
         count(*) FILTER (WHERE c = 'genero' AND present AND NOT parsed) AS lost_genero,
         count(*) FILTER (WHERE c = 'nacionalidad' AND present AND NOT parsed) AS lost_nacionalidad,
         count(*) FILTER (WHERE c = 'edad' AND present AND NOT parsed) AS lost_edad,
         count(*) FILTER (WHERE c = 'etnia' AND present AND NOT parsed) AS lost_etnia
  FROM p GROUP BY anio
),
an AS (
  SELECT anio_proceso AS anio, count(*) AS rows_analytic, round(avg(obtuvo_beneficio), 6) AS positive_rate,
         count(*) FILTER (WHERE nem IS NULL) AS null_nem,
         count(*) FILTER (WHERE quintil_se4 IS NULL) AS null_quintil_se4,
         count(*) FILTER (WHERE cod_depe IS NULL) AS null_cod_depe,
         count(*) FILTER (WHERE edad IS NULL) AS null_edad,
         count(*) FILTER (WHERE genero IS NULL) AS null_genero,
         count(*) FILTER (WHERE nacionalidad IS NULL) AS null_nacionalidad,
         count(*) FILTER (WHERE etnia IS NULL) AS null_etnia,
         count(*) FILTER (WHERE quintil_se4 IS NOT NULL AND quintil_se4 NOT IN (1, 2, 3, 4, 5))
           + count(*) FILTER (WHERE genero IS NOT NULL AND genero NOT IN (1, 2))
           + count(*) FILTER (WHERE obtuvo_beneficio IS NOT NULL AND obtuvo_beneficio NOT IN (0, 1)) AS domain_violations,
         count(*) FILTER (WHERE obtuvo_beneficio IS NULL OR obtuvo_beneficio NOT IN (0, 1)) AS label_not_binary
  FROM a GROUP BY 1
),
wide AS (
  SELECT y.anio, f.rows_fuas, st.rows_staging, an.* EXCLUDE (anio), lost.* EXCLUDE (anio), 0 AS key_in_analytic
  FROM (SELECT DISTINCT anio FROM applications) y
  LEFT JOIN (SELECT anio, count(*) AS rows_fuas FROM fuas GROUP BY 1) f USING (anio)
  LEFT JOIN (SELECT anio, count(*) AS rows_staging FROM staging GROUP BY 1) st USING (anio)
  LEFT JOIN an USING (anio)
  LEFT JOIN lost USING (anio)
)
  SELECT anio, 'rows_fuas' AS metric, CAST(coalesce(rows_fuas, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'rows_staging' AS metric, CAST(coalesce(rows_staging, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'rows_analytic' AS metric, CAST(coalesce(rows_analytic, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'positive_rate' AS metric, CAST(positive_rate AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'null_nem' AS metric, CAST(coalesce(null_nem, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'null_quintil_se4' AS metric, CAST(coalesce(null_quintil_se4, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'null_cod_depe' AS metric, CAST(coalesce(null_cod_depe, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'null_edad' AS metric, CAST(coalesce(null_edad, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'null_genero' AS metric, CAST(coalesce(null_genero, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'null_nacionalidad' AS metric, CAST(coalesce(null_nacionalidad, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'null_etnia' AS metric, CAST(coalesce(null_etnia, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'lost_nem' AS metric, CAST(coalesce(lost_nem, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'lost_quintil_se4' AS metric, CAST(coalesce(lost_quintil_se4, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'lost_decil_se4' AS metric, CAST(coalesce(lost_decil_se4, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'lost_cod_depe' AS metric, CAST(coalesce(lost_cod_depe, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'lost_genero' AS metric, CAST(coalesce(lost_genero, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'lost_nacionalidad' AS metric, CAST(coalesce(lost_nacionalidad, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'lost_edad' AS metric, CAST(coalesce(lost_edad, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'lost_etnia' AS metric, CAST(coalesce(lost_etnia, 0) AS DOUBLE) AS value, false AS alarm FROM wide
  UNION ALL
  SELECT anio, 'key_in_analytic' AS metric, CAST(coalesce(key_in_analytic, 0) AS DOUBLE) AS value, coalesce(key_in_analytic, 0) > 0 AS alarm FROM wide
  UNION ALL
  SELECT anio, 'domain_violations' AS metric, CAST(coalesce(domain_violations, 0) AS DOUBLE) AS value, coalesce(domain_violations, 0) > 0 AS alarm FROM wide
  UNION ALL
  SELECT anio, 'label_not_binary' AS metric, CAST(coalesce(label_not_binary, 0) AS DOUBLE) AS value, coalesce(label_not_binary, 0) > 0 AS alarm FROM wide
