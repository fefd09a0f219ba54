-- Staging: FUAS applicants with typed predictors, joined one-to-one to their award roll-up,
-- with the three-state label.  Years whose FUAS keys repeat yield no rows.
WITH
apps AS (
  SELECT *,
         NULLIF(regexp_replace(mrun, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '') AS key
  FROM applications WHERE proceso = 'FUAS'
),
dup_years AS (
  SELECT anio FROM (SELECT anio, key, count(*) AS n FROM apps WHERE key IS NOT NULL GROUP BY ALL) WHERE n > 1 GROUP BY anio
),
lines AS (
  SELECT a.anio,
         NULLIF(regexp_replace(a.mrun, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '') AS key,
         upper(regexp_replace(coalesce(a.beneficio_beca_fscu, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS code
  FROM awards a
),
classified AS (
  SELECT l.anio, l.key, l.code, coalesce(c.in_catalog, false) AS valid,
         CASE WHEN coalesce(c.in_catalog, false) THEN c.family END AS family
  FROM lines l LEFT JOIN award_codes c ON l.code = c.code
  WHERE l.key IS NOT NULL AND l.code <> ''
),
rollup AS (
  SELECT anio, key,
         coalesce(array_to_string(list_sort(list_distinct(list(code) FILTER (WHERE valid))), '|'), '') AS beneficios_validos,
         array_to_string(list_sort(list_distinct(list(code))), '|') AS beneficios_asignados_raw,
         max(CASE WHEN valid AND family = 'GRATUIDAD' THEN 1 ELSE 0 END) AS tiene_gratuidad,
         max(CASE WHEN valid AND family = 'FSCU' THEN 1 ELSE 0 END) AS tiene_fscu,
         max(CASE WHEN valid AND family = 'BECA' THEN 1 ELSE 0 END) AS tiene_beca,
         max(CASE WHEN valid AND family NOT IN ('GRATUIDAD', 'FSCU', 'BECA') THEN 1 ELSE 0 END) AS tiene_otro,
         max(CASE WHEN valid THEN 1 ELSE 0 END) AS tiene_valido
  FROM classified GROUP BY anio, key
),
typed AS (
  SELECT anio, key AS mrun, proceso,
         CASE WHEN trim(nem) NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
               AND regexp_full_match(regexp_replace(nem, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(nem, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS nem,
         quintil_se4, decil_se4, cod_depe, genero, nacionalidad, edad, etnia,
         coalesce(fec_nac, fec_nac_alu) AS fec_nac, nombre_region, nombre_comuna
  FROM apps WHERE key IS NOT NULL AND anio NOT IN (SELECT anio FROM dup_years)
),
whole AS (
  SELECT * REPLACE (
    {{whole:quintil_se4}} AS quintil_se4, {{whole:decil_se4}} AS decil_se4, {{whole:cod_depe}} AS cod_depe,
    {{whole:genero}} AS genero, {{whole:nacionalidad}} AS nacionalidad, {{whole:edad}} AS edad, {{whole:etnia}} AS etnia)
  FROM typed
)
SELECT w.anio, w.mrun, w.proceso, w.nem, w.quintil_se4, w.decil_se4, w.cod_depe, w.genero, w.nacionalidad, w.edad,
       w.etnia, w.fec_nac, w.nombre_region, w.nombre_comuna,
       coalesce(r.beneficios_validos, '') AS beneficios_validos,
       coalesce(r.beneficios_asignados_raw, '') AS beneficios_asignados_raw,
       coalesce(r.tiene_gratuidad, 0) AS tiene_gratuidad, coalesce(r.tiene_fscu, 0) AS tiene_fscu,
       coalesce(r.tiene_beca, 0) AS tiene_beca, coalesce(r.tiene_otro, 0) AS tiene_otro,
       CASE WHEN r.key IS NULL THEN 'SIN_BENEFICIO'
            WHEN r.tiene_gratuidad = 1 THEN 'GRATUIDAD' WHEN r.tiene_fscu = 1 THEN 'FSCU'
            WHEN r.tiene_beca = 1 THEN 'BECA' WHEN r.tiene_otro = 1 THEN 'OTRO'
            ELSE 'BENEFICIO_DESCONOCIDO' END AS tipo_beneficio,
       CASE WHEN r.tiene_valido = 0 THEN 1 ELSE 0 END AS solo_desconocido,
       CASE WHEN r.tiene_valido = 1 THEN 1 WHEN r.tiene_valido = 0 THEN NULL ELSE 0 END AS obtuvo_beneficio_raw
FROM whole w LEFT JOIN rollup r ON w.anio = r.anio AND w.mrun = r.key
