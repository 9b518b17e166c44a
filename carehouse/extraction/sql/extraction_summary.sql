-- The closing counts of an extraction run.
-- uses: diagnosis_extraction
SELECT count(*) AS total_notes, count(*) FILTER (extracted_cie10 <> '') AS with_code,
       count(*) FILTER (confidence_score > 70) AS high_confidence
FROM diagnosis_extraction
