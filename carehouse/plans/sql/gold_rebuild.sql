-- The profile of the gold layer.
-- uses: profiled_rows=gold_rows, column_profile
SELECT * EXCLUDE (total_chars) FROM column_profile WHERE column_name <> 'extraction_reasoning'
