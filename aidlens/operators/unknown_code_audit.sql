-- Award codes outside the valid catalog per year, with line and person counts.
WITH lines AS (
  SELECT a.anio,
         NULLIF(regexp_replace(a.mrun, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '') AS key,
         upper(regexp_replace(coalesce(a.beneficio_beca_fscu, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS code
  FROM awards a
)
SELECT l.anio, l.code, count(*) AS award_rows, count(DISTINCT l.key) AS persons, bool_or(k.code IS NOT NULL) AS seen_before
FROM lines l LEFT JOIN award_codes k ON l.code = k.code
WHERE l.code <> '' AND NOT coalesce(k.in_catalog, false)
GROUP BY l.anio, l.code
