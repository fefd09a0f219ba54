-- Which variables exist in which year of the FUAS rows, with fill counts.
WITH f AS (SELECT * FROM applications WHERE proceso = 'FUAS'),
long AS (
  SELECT anio, 'nem' AS variable, nem IS NOT NULL AND regexp_replace(nem, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') <> '' AS filled FROM f
  UNION ALL
  SELECT anio, 'quintil_se4' AS variable, quintil_se4 IS NOT NULL AND regexp_replace(quintil_se4, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') <> '' AS filled FROM f
  UNION ALL
  SELECT anio, 'decil_se4' AS variable, decil_se4 IS NOT NULL AND regexp_replace(decil_se4, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') <> '' AS filled FROM f
  UNION ALL
  SELECT anio, 'cod_depe' AS variable, cod_depe IS NOT NULL AND regexp_replace(cod_depe, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') <> '' AS filled FROM f
  UNION ALL
  SELECT anio, 'genero' AS variable, genero IS NOT NULL AND regexp_replace(genero, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') <> '' AS filled FROM f
  UNION ALL
  SELECT anio, 'nacionalidad' AS variable, nacionalidad IS NOT NULL AND regexp_replace(nacionalidad, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') <> '' AS filled FROM f
  UNION ALL
  SELECT anio, 'edad' AS variable, edad IS NOT NULL AND regexp_replace(edad, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') <> '' AS filled FROM f
  UNION ALL
  SELECT anio, 'etnia' AS variable, etnia IS NOT NULL AND regexp_replace(etnia, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') <> '' AS filled FROM f
  UNION ALL
  SELECT anio, 'fec_nac', (fec_nac IS NOT NULL AND regexp_replace(fec_nac, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') <> '') OR (fec_nac_alu IS NOT NULL AND regexp_replace(fec_nac_alu, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') <> '') FROM f
  UNION ALL
  SELECT anio, 'nombre_region' AS variable, nombre_region IS NOT NULL AND regexp_replace(nombre_region, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') <> '' AS filled FROM f
  UNION ALL
  SELECT anio, 'nombre_comuna' AS variable, nombre_comuna IS NOT NULL AND regexp_replace(nombre_comuna, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') <> '' AS filled FROM f
)
SELECT anio, variable, count(*) AS rows, count(*) FILTER (WHERE filled) AS filled,
       count(*) FILTER (WHERE filled) > 0 AS available,
       CASE WHEN count(*) FILTER (WHERE filled) > 0 THEN round(100.0 * count(*) FILTER (WHERE filled) / count(*), 2) END AS filled_pct
FROM long GROUP BY anio, variable
