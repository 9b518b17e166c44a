-- The claims that lack a required field or point to nothing, with their reasons.
-- uses: claim_rows, spellings=source_spellings, code_forms
WITH listed AS (
    SELECT DISTINCT normal_code, true AS is_listed FROM pathologies JOIN code_forms ON raw_code = code
), held AS (
    SELECT DISTINCT numero_certificado AS certificate_number, true AS is_held FROM certificates
)
SELECT claim_id, certificate_number, cie10_code, fecha_ocurrido,
       concat_ws(',', if(claim_id IS NULL, 'no_id', NULL), if(occurrence_date IS NULL, 'no_date', NULL),
                 if(is_held, NULL, 'unknown_certificate'),
                 if(cie10_code IS NULL OR is_listed, NULL, 'unknown_code')) AS reasons
FROM claim_rows
LEFT JOIN held USING (certificate_number)
LEFT JOIN code_forms ON raw_code = cie10_code
LEFT JOIN listed USING (normal_code)
WHERE reasons <> ''
