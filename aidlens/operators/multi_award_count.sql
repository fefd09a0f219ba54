-- Applicants holding more than one distinct valid award, by year and award type.
WITH staging AS ({{build_cohort_staging}})
SELECT anio, tipo_beneficio, count(*) AS applicants,
       count(*) FILTER (WHERE len(string_split(beneficios_validos, '|')) > 1 AND beneficios_validos <> '') AS multi_award
FROM staging GROUP BY anio, tipo_beneficio
