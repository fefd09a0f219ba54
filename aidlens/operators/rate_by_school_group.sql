-- Benefit rate per year by recoded school-type group.
WITH a AS ({{build_analytic_layer}})
SELECT anio_proceso,
       CASE WHEN cod_depe IN (1, 2, 6) THEN 'PUBLICO_MUNICIPAL' WHEN cod_depe IN (3, 5) THEN 'PARTICULAR_SUBVENCIONADO'
            WHEN cod_depe = 4 THEN 'PARTICULAR_PAGADO' ELSE 'DESCONOCIDO' END AS school_group,
       count(*) AS n, count(*) FILTER (WHERE obtuvo_beneficio = 1) AS beneficiaries,
       round(count(*) FILTER (WHERE obtuvo_beneficio = 1) / count(*), 4) AS positive_rate
FROM a GROUP BY ALL
