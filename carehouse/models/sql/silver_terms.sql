-- Coverage periods with their durations.
-- uses: run_time
SELECT id AS term_id, certificate_number AS member_id, fecha_inicio_vigencia AS start_date,
       fecha_fin_periodo AS end_date, end_date - start_date AS duration_days,
       (FROM run_time) AS _ingested_at, 'terms_dummy.csv' AS _source_file
FROM terms
