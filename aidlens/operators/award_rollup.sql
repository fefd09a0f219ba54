-- One row per (year, person) with a non-empty code: code lists, family flags, award type.
WITH lines AS (
  SELECT a.anio,
         NULLIF(regexp_replace(a.mrun, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '') AS key,
         upper(regexp_replace(coalesce(a.beneficio_beca_fscu, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS code
  FROM awards a
),
c AS (
  SELECT l.anio, l.key, l.code, coalesce(k.in_catalog, false) AS valid,
         CASE WHEN coalesce(k.in_catalog, false) THEN k.family END AS family
  FROM lines l LEFT JOIN award_codes k ON l.code = k.code WHERE l.key IS NOT NULL AND l.code <> ''
),
g AS (
  SELECT anio, key AS mrun,
         coalesce(array_to_string(list_sort(list_distinct(list(code) FILTER (WHERE valid))), '|'), '') AS beneficios_validos,
         array_to_string(list_sort(list_distinct(list(code))), '|') AS beneficios_asignados_raw,
         max(CASE WHEN valid AND family = 'GRATUIDAD' THEN 1 ELSE 0 END) AS tiene_gratuidad,
         max(CASE WHEN valid AND family = 'FSCU' THEN 1 ELSE 0 END) AS tiene_fscu,
         max(CASE WHEN valid AND family = 'BECA' THEN 1 ELSE 0 END) AS tiene_beca,
         max(CASE WHEN valid AND family NOT IN ('GRATUIDAD', 'FSCU', 'BECA') THEN 1 ELSE 0 END) AS tiene_otro,
         max(CASE WHEN valid THEN 1 ELSE 0 END) AS tiene_valido
  FROM c GROUP BY anio, key
)
SELECT anio, mrun, beneficios_validos, beneficios_asignados_raw, tiene_gratuidad, tiene_fscu, tiene_beca, tiene_otro,
       CASE WHEN tiene_gratuidad = 1 THEN 'GRATUIDAD' WHEN tiene_fscu = 1 THEN 'FSCU' WHEN tiene_beca = 1 THEN 'BECA'
            WHEN tiene_otro = 1 THEN 'OTRO' ELSE 'BENEFICIO_DESCONOCIDO' END AS tipo_beneficio, tiene_valido
FROM g
