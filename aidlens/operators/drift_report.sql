-- Feature drift 2024 to 2025: PSI, missing shares, status per model feature and overall.
WITH staging AS ({{build_cohort_staging}}),
num AS ({{numeric_psi}}),
cat AS ({{categorical_psi}}),
p AS (
  SELECT feature, psi FROM num
  UNION ALL SELECT feature, psi FROM cat WHERE feature IN ('quintil_se4', 'cod_depe', 'genero', 'nacionalidad')
),
miss AS (
  SELECT 'nem' AS feature, avg(CAST(nem IS NULL AS DOUBLE)) FILTER (WHERE anio = 2024) AS b,
         avg(CAST(nem IS NULL AS DOUBLE)) FILTER (WHERE anio = 2025) AS c FROM staging
  UNION ALL SELECT 'quintil_se4', avg(CAST(quintil_se4 IS NULL AS DOUBLE)) FILTER (WHERE anio = 2024),
         avg(CAST(quintil_se4 IS NULL AS DOUBLE)) FILTER (WHERE anio = 2025) FROM staging
  UNION ALL SELECT 'cod_depe', avg(CAST(cod_depe IS NULL AS DOUBLE)) FILTER (WHERE anio = 2024),
         avg(CAST(cod_depe IS NULL AS DOUBLE)) FILTER (WHERE anio = 2025) FROM staging
  UNION ALL SELECT 'edad', avg(CAST(edad IS NULL AS DOUBLE)) FILTER (WHERE anio = 2024),
         avg(CAST(edad IS NULL AS DOUBLE)) FILTER (WHERE anio = 2025) FROM staging
  UNION ALL SELECT 'genero', avg(CAST(genero IS NULL AS DOUBLE)) FILTER (WHERE anio = 2024),
         avg(CAST(genero IS NULL AS DOUBLE)) FILTER (WHERE anio = 2025) FROM staging
  UNION ALL SELECT 'nacionalidad', avg(CAST(nacionalidad IS NULL AS DOUBLE)) FILTER (WHERE anio = 2024),
         avg(CAST(nacionalidad IS NULL AS DOUBLE)) FILTER (WHERE anio = 2025) FROM staging
),
r AS (
  SELECT p.feature, round(p.psi, 6) AS psi, round(m.b, 6) AS baseline_missing, round(m.c, 6) AS current_missing,
         CASE WHEN p.psi IS NULL THEN 'high_drift' WHEN p.psi < 0.10 THEN 'stable' WHEN p.psi < 0.25 THEN 'watch'
              ELSE 'high_drift' END AS status
  FROM p JOIN miss m USING (feature)
)
SELECT feature, 2024 AS baseline_year, 2025 AS current_year, psi, baseline_missing, current_missing, status,
       max(psi) OVER () AS max_psi,
       CASE WHEN max(psi) OVER () IS NULL THEN 'high_drift' WHEN max(psi) OVER () < 0.10 THEN 'stable'
            WHEN max(psi) OVER () < 0.25 THEN 'watch' ELSE 'high_drift' END AS overall_status
FROM r
