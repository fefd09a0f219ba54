-- Per-year run metrics of the cohort build: funnel, award code classes, matches, positive rate.
WITH staging AS ({{build_cohort_staging}}),
lines AS (
  SELECT a.anio, NULLIF(regexp_replace(a.mrun, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '') AS key,
         upper(regexp_replace(coalesce(a.beneficio_beca_fscu, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS code
  FROM awards a
),
cl AS (
  SELECT l.*, CASE WHEN l.code = '' THEN 'empty' WHEN k.in_catalog THEN 'valid'
                   WHEN k.code IS NOT NULL THEN 'unknown_seen' ELSE 'unknown_new' END AS cls
  FROM lines l LEFT JOIN award_codes k ON l.code = k.code
),
aw AS (
  SELECT anio, count(*) AS award_rows, count(*) FILTER (WHERE cls = 'valid') AS award_rows_valid,
         count(*) FILTER (WHERE cls IN ('unknown_seen', 'unknown_new')) AS award_rows_unknown,
         count(*) FILTER (WHERE cls = 'empty') AS award_rows_empty,
         coalesce(array_to_string(list_sort(list_distinct(list(code) FILTER (WHERE cls = 'unknown_new'))), '|'), '')
           AS new_unknown_codes
  FROM cl GROUP BY anio
),
ko AS (
  SELECT anio, count(*) AS keys_only_unknown FROM (
    SELECT anio, key FROM cl WHERE key IS NOT NULL AND code <> '' GROUP BY ALL HAVING NOT bool_or(cls = 'valid'))
  GROUP BY anio
),
src AS (
  SELECT anio, count(*) AS rows_source, count(*) FILTER (WHERE proceso = 'FUAS') AS rows_fuas,
         count(*) FILTER (WHERE proceso = 'FUAS' AND NULLIF(regexp_replace(mrun, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '') IS NULL) AS fuas_null_keys
  FROM applications GROUP BY anio
),
st AS (
  SELECT anio, count(*) FILTER (WHERE obtuvo_beneficio_raw = 1) AS matched_valid,
         count(*) FILTER (WHERE obtuvo_beneficio_raw IS NULL) AS matched_only_unknown,
         count(*) FILTER (WHERE obtuvo_beneficio_raw = 0) AS unmatched,
         count(*) FILTER (WHERE len(string_split(beneficios_validos, '|')) > 1) AS multi_award
  FROM staging GROUP BY anio
)
SELECT src.anio, rows_source, rows_fuas, fuas_null_keys, coalesce(award_rows, 0) AS award_rows,
       coalesce(award_rows_valid, 0) AS award_rows_valid, coalesce(award_rows_unknown, 0) AS award_rows_unknown,
       coalesce(award_rows_empty, 0) AS award_rows_empty, coalesce(new_unknown_codes, '') AS new_unknown_codes,
       coalesce(keys_only_unknown, 0) AS keys_only_unknown, coalesce(matched_valid, 0) AS matched_valid,
       coalesce(matched_only_unknown, 0) AS matched_only_unknown, coalesce(unmatched, 0) AS unmatched,
       round(100.0 * coalesce(matched_valid, 0) / nullif(coalesce(matched_valid, 0) + coalesce(unmatched, 0), 0), 4)
         AS positive_rate_pct,
       coalesce(multi_award, 0) AS multi_award
FROM src LEFT JOIN aw USING (anio) LEFT JOIN ko USING (anio) LEFT JOIN st USING (anio)
