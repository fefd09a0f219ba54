-- Highest and lowest scored applicant per model version and year, ties to the lowest key.
WITH staging AS ({{build_cohort_staging}}),
latest AS (
  SELECT model_version, anio, mrun, arg_max(probability, (scored_at, probability)) AS probability
  FROM batch_scores WHERE probability IS NOT NULL GROUP BY ALL
),
s AS (
  SELECT l.model_version, l.anio, l.mrun, l.probability, st.nem, st.quintil_se4, st.cod_depe, st.edad, st.genero,
         st.nacionalidad,
         row_number() OVER (PARTITION BY l.model_version, l.anio ORDER BY l.probability DESC, l.mrun) AS hi,
         row_number() OVER (PARTITION BY l.model_version, l.anio ORDER BY l.probability, l.mrun) AS lo
  FROM latest l JOIN staging st ON l.anio = st.anio AND l.mrun = st.mrun
)
SELECT model_version, anio, 'high' AS which, mrun, probability, nem, quintil_se4, cod_depe, edad, genero, nacionalidad
FROM s WHERE hi = 1
UNION ALL
SELECT model_version, anio, 'low', mrun, probability, nem, quintil_se4, cod_depe, edad, genero, nacionalidad
FROM s WHERE lo = 1
