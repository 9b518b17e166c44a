-- The rows of the gold tables for profiling, with a blank row each.
-- uses: dim_members, fact_interacciones_clinicas, dim_diagnosticos
WITH blank AS (SELECT 1)
SELECT 'dim_members' AS table_name, to_json(t) AS cells FROM dim_members t FULL JOIN blank ON false
UNION ALL SELECT 'dim_diagnosticos', to_json(t) FROM dim_diagnosticos t FULL JOIN blank ON false
UNION ALL SELECT 'fact_interacciones_clinicas', to_json(t) FROM fact_interacciones_clinicas t FULL JOIN blank ON false
UNION ALL SELECT 'fact_diagnoses_inferidos', to_json(t) FROM diagnosis_extraction t FULL JOIN blank ON false
