-- The diagnosis catalog under standard names.
-- uses: run_time
SELECT id AS diagnosis_id, code AS cie10_code, name AS diagnosis_name,
       (FROM run_time) AS _ingested_at, 'pathologies_clean.csv' AS _source_file
FROM pathologies
