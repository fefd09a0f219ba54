-- Class of every award line's normalised code.
SELECT a.anio, a.mrun, n.code,
       CASE WHEN n.code = '' THEN 'empty' WHEN c.in_catalog THEN 'valid'
            WHEN c.code IS NOT NULL THEN 'unknown_seen' ELSE 'unknown_new' END AS code_class
FROM awards a
CROSS JOIN LATERAL (SELECT upper(regexp_replace(coalesce(a.beneficio_beca_fscu, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS code) n
LEFT JOIN award_codes c ON n.code = c.code
