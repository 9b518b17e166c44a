-- The rows of the bronze tables for profiling. A full join that matches nothing adds each table's blank row.
-- uses: run_time
WITH blank AS (SELECT 1)
SELECT 'bronze_certificates' AS table_name, to_json(t) AS cells
FROM (SELECT *, (FROM run_time) AS _ingested_at, 'certificate_dummy.csv' AS _source_file FROM certificates) t
FULL JOIN blank ON false
UNION ALL SELECT 'bronze_terms', to_json(t)
FROM (SELECT *, (FROM run_time) AS _ingested_at, 'terms_dummy.csv' AS _source_file FROM terms) t
FULL JOIN blank ON false
UNION ALL SELECT 'bronze_consultas', to_json(t)
FROM (SELECT *, (FROM run_time) AS _ingested_at, 'consultas_dummy.csv' AS _source_file FROM consultas) t
FULL JOIN blank ON false
UNION ALL SELECT 'bronze_claims', to_json(t)
FROM (SELECT *, (FROM run_time) AS _ingested_at, 'claims_dummy.csv' AS _source_file FROM claims) t
FULL JOIN blank ON false
UNION ALL SELECT 'bronze_pathologies', to_json(t)
FROM (SELECT *, (FROM run_time) AS _ingested_at, 'pathologies_clean.csv' AS _source_file FROM pathologies) t
FULL JOIN blank ON false
