-- How often the codes of each tenth of the confidence scale are right.
-- uses: diagnosis_extraction, spellings=all_spellings, code_forms
SELECT (floor(confidence_score / 10) * 10)::BIGINT AS confidence_from, count(*) AS notes,
       count(*) FILTER (l.normal_code = p.normal_code) AS correct, avg(confidence_score) AS mean_confidence,
       correct / notes AS correct_share
FROM note_labels
JOIN (SELECT DISTINCT consulta_id, extracted_cie10, confidence_score FROM diagnosis_extraction) USING (consulta_id)
JOIN code_forms p ON p.raw_code = extracted_cie10 AND p.normal_code <> ''
LEFT JOIN code_forms l ON l.raw_code = cie10
GROUP BY confidence_from
