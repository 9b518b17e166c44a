-- The null and repeated values of the sources' keys.
WITH keyed(table_name, column_name, key_value, whole_row) AS (
    SELECT 'certificates', 'id', id::VARCHAR, to_json(t) FROM certificates t
    UNION ALL SELECT 'certificates', 'numero_certificado', numero_certificado::VARCHAR, to_json(t) FROM certificates t
    UNION ALL SELECT 'terms', 'id', id::VARCHAR, to_json(t) FROM terms t
    UNION ALL SELECT 'consultas', 'id', id::VARCHAR, to_json(t) FROM consultas t
    UNION ALL SELECT 'claims', 'siniestro', siniestro, to_json(t) FROM claims t
    UNION ALL SELECT 'pathologies', 'id', id::VARCHAR, to_json(t) FROM pathologies t
    UNION ALL SELECT 'pathologies', 'code', code, to_json(t) FROM pathologies t
)
SELECT table_name, column_name, key_value, if(key_value IS NULL, 'not_null', 'unique') AS check_name,
       count(*) AS row_count, count(DISTINCT whole_row) AS variants
FROM keyed
GROUP BY table_name, column_name, key_value
HAVING key_value IS NULL OR count(*) > 1
