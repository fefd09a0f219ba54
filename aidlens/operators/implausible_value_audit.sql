-- Implausible ages and school scores per year, with rule breaches and extremes.
WITH a AS ({{build_analytic_layer}})
SELECT anio_proceso, count(*) FILTER (WHERE edad < 15) AS edad_lt_15, count(*) FILTER (WHERE edad >= 60) AS edad_ge_60,
       count(*) FILTER (WHERE edad >= 80) AS edad_ge_80, count(*) FILTER (WHERE edad >= 90) AS edad_ge_90,
       count(*) FILTER (WHERE edad >= 100) AS edad_ge_100, count(*) FILTER (WHERE nem = 100) AS nem_eq_100,
       count(*) FILTER (WHERE nem < 300) AS nem_lt_300,
       count(*) FILTER (WHERE edad < 15 OR edad > 90) AS edad_rule_breaches,
       count(*) FILTER (WHERE nem < 300 OR nem > 700 OR nem = 100) AS nem_rule_breaches,
       min(edad) AS edad_min, max(edad) AS edad_max, min(nem) AS nem_min, max(nem) AS nem_max
FROM a GROUP BY anio_proceso
