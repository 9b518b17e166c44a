-- The 36 checks of the warehouse.
-- uses: dim_members, silver_diagnosticos, fact_interacciones_clinicas, dim_diagnosticos
WITH cells(table_name, column_name, is_key, value) AS (
    SELECT 'bronze_certificates', 'id', true, list(id::VARCHAR) FROM certificates
    UNION ALL SELECT 'bronze_terms', 'id', true, list(id::VARCHAR) FROM terms
    UNION ALL SELECT 'bronze_consultas', 'id', true, list(id::VARCHAR) FROM consultas
    UNION ALL SELECT 'bronze_claims', 'siniestro', true, list(siniestro) FROM claims
    UNION ALL SELECT 'bronze_pathologies', 'id', true, list(id::VARCHAR) FROM pathologies
    UNION ALL SELECT 'silver_members', 'member_id', true, list(member_id::VARCHAR) FROM silver_members
    UNION ALL SELECT 'silver_members', 'certificate_number', false, list(certificate_number::VARCHAR)
              FROM silver_members
    UNION ALL SELECT 'silver_terms', 'term_id', true, list(term_id::VARCHAR) FROM silver_terms
    UNION ALL SELECT 'silver_consultas', 'consulta_id', true, list(consulta_id::VARCHAR) FROM silver_consultas
    UNION ALL SELECT 'silver_claims', 'claim_id', true, list(claim_id) FROM silver_claims
    UNION ALL SELECT 'silver_diagnosticos', 'diagnosis_id', true, list(diagnosis_id::VARCHAR) FROM silver_diagnosticos
    UNION ALL SELECT 'silver_diagnosticos', 'cie10_code', false, list(cie10_code) FROM silver_diagnosticos
    UNION ALL SELECT 'dim_members', 'member_id', true, list(member_id::VARCHAR) FROM dim_members
    UNION ALL SELECT 'dim_diagnosticos', 'diagnosis_key', true, list(diagnosis_key::VARCHAR) FROM dim_diagnosticos
    UNION ALL SELECT 'dim_diagnosticos', 'cie10_code', true, list(cie10_code) FROM dim_diagnosticos
    UNION ALL SELECT 'dim_diagnosticos', 'diagnosis_name', false, list(diagnosis_name) FROM dim_diagnosticos
    UNION ALL SELECT 'dim_diagnosticos', 'cie10_category', false, list(cie10_category) FROM dim_diagnosticos
    UNION ALL SELECT 'dim_diagnosticos', 'total_patients', false, list(total_patients::VARCHAR) FROM dim_diagnosticos
    UNION ALL SELECT 'dim_diagnosticos', 'total_occurrences', false, list(total_occurrences::VARCHAR)
              FROM dim_diagnosticos
    UNION ALL SELECT 'dim_diagnosticos', '_created_at', false, list(_created_at::VARCHAR) FROM dim_diagnosticos
    UNION ALL SELECT 'fact_interacciones_clinicas', 'interaction_key', true, list(interaction_key::VARCHAR)
              FROM fact_interacciones_clinicas
), counted(table_name, column_name, check_name, failures) AS (
    SELECT table_name, column_name, 'not_null', coalesce(len(value) - list_count(value), 0) FROM cells
    UNION ALL
    SELECT table_name, column_name, 'unique',
           coalesce(len([times FOR times IN map_values(list_histogram(value)) IF times > 1]), 0)
    FROM cells WHERE is_key
    UNION ALL
    SELECT 'fact_interacciones_clinicas', 'member_id', 'relationships', count(member_id)
    FROM fact_interacciones_clinicas ANTI JOIN dim_members USING (member_id)
)
SELECT *, failures = 0 AS passed FROM counted
