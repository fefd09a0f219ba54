-- Mis-decoding signs and correctly decoded words per year and text column.
WITH long AS (
  SELECT anio, 'proceso' AS "column", proceso AS v FROM applications
  UNION ALL SELECT anio, 'nombre_region', nombre_region FROM applications
  UNION ALL SELECT anio, 'nombre_comuna', nombre_comuna FROM applications
)
SELECT anio, "column", count(v) AS non_null,
       count(*) FILTER (WHERE contains(v, 'Ã') OR contains(v, ' Â')) AS bad_sign_rows,
       count(*) FILTER (WHERE contains(v, 'Región') OR contains(v, 'Ñuble') OR contains(v, 'Ñuñoa')
                          OR contains(v, 'Biobío') OR contains(v, 'Los Ríos') OR contains(v, 'Araucanía')) AS known_word_rows,
       count(*) FILTER (WHERE contains(v, 'Ã') OR contains(v, ' Â')) > 0 AS suspect
FROM long GROUP BY anio, "column"
