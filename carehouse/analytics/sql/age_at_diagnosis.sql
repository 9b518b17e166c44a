-- Every diagnosis from claims and notes with the member's true age on that day.
-- uses: claim_rows, diagnosis_extraction
WITH found(origin, record_id, member_id, cie10_code, diagnosis_date) AS (
    SELECT 'claim', claim_id, id, cie10_code, occurrence_date
    FROM claim_rows LEFT JOIN certificates ON numero_certificado = certificate_number
    UNION ALL
    SELECT 'note', consulta_id::VARCHAR, member_id, extracted_cie10, consultation_date FROM diagnosis_extraction
)
SELECT found.*, year(diagnosis_date) - year(fecha_nacimiento)
                - (strftime(diagnosis_date, '%m%d') < strftime(fecha_nacimiento, '%m%d'))::INTEGER AS age_at_diagnosis
FROM found LEFT JOIN certificates ON id = member_id
WHERE cie10_code IS NOT NULL
