-- A verdict on each code that the model gave.
-- uses: diagnosis_extraction, spellings=all_spellings, code_forms
WITH used AS (
    SELECT extracted_cie10, count(*) AS notes, count(DISTINCT member_id) AS patients,
           avg(confidence_score) AS mean_confidence
    FROM diagnosis_extraction
    GROUP BY ALL
), listed AS (
    SELECT code, normal_code FROM pathologies JOIN code_forms ON raw_code = code
)
SELECT extracted_cie10,
       CASE WHEN extracted_cie10 IN (SELECT code FROM listed) THEN 'valid'
            WHEN normal_code IN (SELECT normal_code FROM listed) THEN 'repairable'
            WHEN well_formed THEN 'unknown'
            ELSE 'malformed'
       END AS verdict,
       notes, patients, mean_confidence
FROM used JOIN code_forms ON raw_code = extracted_cie10
