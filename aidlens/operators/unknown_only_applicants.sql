-- People whose award lines carry only unknown codes in a year.
WITH lines AS (
  SELECT a.anio, NULLIF(regexp_replace(a.mrun, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '') AS key,
         upper(regexp_replace(coalesce(a.beneficio_beca_fscu, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS code
  FROM awards a
),
c AS (SELECT l.*, coalesce(k.in_catalog, false) AS valid FROM lines l LEFT JOIN award_codes k ON l.code = k.code
      WHERE l.key IS NOT NULL AND l.code <> '')
SELECT anio, key AS mrun, array_to_string(list_sort(list_distinct(list(code))), '|') AS unknown_codes
FROM c GROUP BY anio, key HAVING NOT bool_or(valid)
