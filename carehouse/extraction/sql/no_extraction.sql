-- The inferred diagnoses before any extraction has run.
SELECT 0::BIGINT AS consulta_id, 0::BIGINT AS member_id, NULL::DATE AS consultation_date, '' AS extracted_cie10
WHERE false
