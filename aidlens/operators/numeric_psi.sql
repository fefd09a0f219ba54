-- PSI of school score and age between 2024 and 2025 with baseline-decile, right-closed bins.
WITH staging AS ({{build_cohort_staging}}),
long AS (
  SELECT anio, 'nem' AS feature, nem AS v FROM staging WHERE anio IN (2024, 2025)
  UNION ALL SELECT anio, 'edad', CAST(edad AS DOUBLE) FROM staging WHERE anio IN (2024, 2025)
),
q AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(v, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])))
         AS edges
  FROM long WHERE anio = 2024 AND v IS NOT NULL GROUP BY feature
),
binned AS (
  SELECT l.feature, l.anio, 1 + len(list_filter(q.edges[2:len(q.edges) - 1], lambda e: e < l.v)) AS bin
  FROM long l JOIN q USING (feature) WHERE l.v IS NOT NULL AND len(q.edges) >= 3
),
grid AS (SELECT feature, unnest(range(1, len(edges))) AS bin FROM q WHERE len(edges) >= 3),
c AS (
  SELECT g.feature, g.bin, count(b.bin) FILTER (WHERE b.anio = 2024) AS bn, count(b.bin) FILTER (WHERE b.anio = 2025) AS cn
  FROM grid g LEFT JOIN binned b USING (feature, bin) GROUP BY ALL
),
s AS (
  SELECT *, greatest(bn / sum(bn) OVER (PARTITION BY feature), 1e-6) AS bs0,
         greatest(cn / sum(cn) OVER (PARTITION BY feature), 1e-6) AS cs0
  FROM c
),
n AS (SELECT *, bs0 / sum(bs0) OVER (PARTITION BY feature) AS bs, cs0 / sum(cs0) OVER (PARTITION BY feature) AS cs FROM s)
SELECT feature, 2024 AS baseline_year, 2025 AS current_year, CAST(count(*) AS INTEGER) AS bins,
       sum((cs - bs) * ln(cs / bs)) AS psi
FROM n GROUP BY feature
