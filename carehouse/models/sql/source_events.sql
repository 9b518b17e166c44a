-- Consultations, claims and membership starts in one shape, before members are looked up.
-- uses: silver_consultas, silver_claims, silver_terms
SELECT 'CONSULTA' AS interaction_type, consulta_id::VARCHAR AS interaction_id, consultation_date AS interaction_date,
       member_id, specialty, doctor_id, closure_json, _ingested_at
FROM silver_consultas
UNION ALL BY NAME
SELECT 'SINIESTRO' AS interaction_type, claim_id AS interaction_id, occurrence_date AS interaction_date,
       certificate_number, cie10_code, claim_id, _ingested_at
FROM silver_claims
UNION ALL BY NAME
SELECT 'INICIO_MEMBRESIA' AS interaction_type, term_id::VARCHAR AS interaction_id, start_date AS interaction_date,
       member_id, _ingested_at
FROM silver_terms
