-- Equal-width histograms: school score in 60 bins, age up to 60 in 45 bins, every bin present.
WITH a AS ({{build_analytic_layer}}),
v AS (
  SELECT anio_proceso, 'nem' AS "column", 60 AS bins, nem AS x FROM a WHERE nem IS NOT NULL
  UNION ALL SELECT anio_proceso, 'edad', 45, CAST(edad AS DOUBLE) FROM a WHERE edad IS NOT NULL AND edad <= 60
),
r AS (
  SELECT anio_proceso, "column", any_value(bins) AS bins,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY ALL
),
g AS (SELECT r.*, (hi - lo) / bins AS w, b.bin FROM r, range(0, 60) b(bin) WHERE b.bin < r.bins),
c AS (
  SELECT v.anio_proceso, v."column", least(CAST(floor((v.x - r.lo) / ((r.hi - r.lo) / r.bins)) AS INTEGER), r.bins - 1) AS bin,
         count(*) AS n
  FROM v JOIN r USING (anio_proceso, "column") GROUP BY ALL
)
SELECT g.anio_proceso, g."column", CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.w AS bin_low,
       g.lo + (g.bin + 1) * g.w AS bin_high, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.anio_proceso = c.anio_proceso AND g."column" = c."column" AND g.bin = c.bin
