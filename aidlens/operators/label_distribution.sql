-- Three-state label counts per year, excluded share and positive rate.
WITH staging AS ({{build_cohort_staging}})
SELECT anio, count(*) FILTER (WHERE obtuvo_beneficio_raw = 1) AS label_1,
       count(*) FILTER (WHERE obtuvo_beneficio_raw = 0) AS label_0,
       count(*) FILTER (WHERE obtuvo_beneficio_raw IS NULL) AS label_null,
       round(100.0 * count(*) FILTER (WHERE obtuvo_beneficio_raw IS NULL) / count(*), 4) AS excluded_pct,
       round(count(*) FILTER (WHERE obtuvo_beneficio_raw = 1)
             / nullif(count(*) FILTER (WHERE obtuvo_beneficio_raw IS NOT NULL), 0), 6) AS positive_rate
FROM staging GROUP BY anio
