-- How FUAS applicants match the award extract, per year.
WITH staging AS ({{build_cohort_staging}})
SELECT anio, count(*) AS applicants, count(*) FILTER (WHERE obtuvo_beneficio_raw = 1) AS with_valid,
       count(*) FILTER (WHERE obtuvo_beneficio_raw IS NULL) AS only_unknown,
       count(*) FILTER (WHERE obtuvo_beneficio_raw = 0) AS without_award,
       round(100.0 * count(*) FILTER (WHERE obtuvo_beneficio_raw = 1) / count(*), 4) AS pct_with_valid
FROM staging GROUP BY anio
