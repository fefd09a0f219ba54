-- Per year over FUAS rows: keys seen more than once and rows beyond each first.
WITH k AS (
  SELECT anio, NULLIF(regexp_replace(mrun, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '') AS key FROM applications WHERE proceso = 'FUAS'
),
g AS (SELECT anio, key, count(*) AS n FROM k WHERE key IS NOT NULL GROUP BY ALL)
SELECT r.anio, r.fuas_rows, coalesce(d.dk, 0) AS duplicated_keys, coalesce(d.extra, 0) AS extra_rows,
       coalesce(d.dk, 0) = 0 AS passed
FROM (SELECT anio, count(*) AS fuas_rows FROM k GROUP BY anio) r
LEFT JOIN (SELECT anio, count(*) FILTER (WHERE n > 1) AS dk, sum(n - 1) AS extra FROM g GROUP BY anio) d USING (anio)
