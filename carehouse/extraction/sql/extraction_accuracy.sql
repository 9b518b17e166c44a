-- Precision and recall per code category.
-- uses: diagnosis_extraction, spellings=all_spellings, code_forms
WITH compared AS (
    SELECT nullif(l.normal_code, '') AS truth, nullif(p.normal_code, '') AS guess
    FROM note_labels
    JOIN (SELECT DISTINCT consulta_id, extracted_cie10 FROM diagnosis_extraction) USING (consulta_id)
    LEFT JOIN code_forms l ON l.raw_code = cie10
    LEFT JOIN code_forms p ON p.raw_code = extracted_cie10
)
SELECT cie10_category, count(*) FILTER (left(truth, 1) = cie10_category) AS labelled,
       count(*) FILTER (left(guess, 1) = cie10_category) AS predicted, count(*) FILTER (truth = guess) AS correct,
       correct / nullif(predicted, 0) AS precision_rate, correct / nullif(labelled, 0) AS recall_rate
FROM (SELECT *, unnest(list_distinct([left(truth, 1), left(guess, 1)])) AS cie10_category FROM compared)
GROUP BY cie10_category
