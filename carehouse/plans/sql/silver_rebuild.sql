-- The profile of the silver layer.
-- uses: profiled_rows=silver_rows, column_profile
SELECT * EXCLUDE (total_chars), if(row_count > 0, (FROM run_time), NULL) AS ingested_at FROM column_profile
