-- Rows per raw application track and year.
SELECT anio, proceso, count(*) AS rows, coalesce(proceso = 'FUAS', false) AS in_population
FROM applications GROUP BY anio, proceso
