-- The rows of the silver tables for profiling, with a blank row each.
-- uses: silver_members, silver_terms, silver_consultas, silver_claims, silver_diagnosticos
WITH blank AS (SELECT 1)
SELECT 'silver_members' AS table_name, to_json(t) AS cells FROM silver_members t FULL JOIN blank ON false
UNION ALL SELECT 'silver_terms', to_json(t) FROM silver_terms t FULL JOIN blank ON false
UNION ALL SELECT 'silver_consultas', to_json(t) FROM silver_consultas t FULL JOIN blank ON false
UNION ALL SELECT 'silver_claims', to_json(t) FROM silver_claims t FULL JOIN blank ON false
UNION ALL SELECT 'silver_diagnosticos', to_json(t) FROM silver_diagnosticos t FULL JOIN blank ON false
