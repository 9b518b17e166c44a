-- What the offline model makes of each note.
SELECT id AS consulta_id, if(trim(closure, ' ') = '', 'call_failed', 'ok') AS status,
       nullif(regexp_extract(closure, '[A-Z][0-9]{2}(\.[0-9])?'), '') AS extracted_cie10,
       if(extracted_cie10 IS NULL, 0, 70) AS confidence_score
FROM consultas
WHERE closure IS NOT NULL
