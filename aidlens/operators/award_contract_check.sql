-- Award extract contract per year: required columns, null keys and null codes.
WITH y AS (
  SELECT anio, bool_or(mrun IS NOT NULL) AS has_mrun, bool_or(beneficio_beca_fscu IS NOT NULL) AS has_code,
         count(*) FILTER (WHERE NULLIF(regexp_replace(mrun, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '') IS NULL) AS null_keys,
         count(*) FILTER (WHERE NULLIF(regexp_replace(beneficio_beca_fscu, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '') IS NULL) AS null_codes
  FROM awards GROUP BY anio
)
SELECT anio, 'missing_columns' AS "check", 'error' AS severity,
       (CAST(NOT has_mrun AS INT) + CAST(NOT has_code AS INT)) > 0 AS failed,
       CAST(NOT has_mrun AS BIGINT) + CAST(NOT has_code AS BIGINT) AS count,
       concat_ws(',', CASE WHEN NOT has_code THEN 'beneficio_beca_fscu' END, CASE WHEN NOT has_mrun THEN 'mrun' END) AS detail
FROM y
UNION ALL SELECT anio, 'null_keys', 'warning', null_keys > 0, null_keys, '' FROM y
UNION ALL SELECT anio, 'null_codes', 'warning', null_codes > 0, null_codes, '' FROM y
