-- Consultations with typed dates.
-- uses: run_time
SELECT id AS consulta_id, certificate_number AS member_id,
       CASE WHEN trim(fecha_consulta, ' ') NOT LIKE '0000%'
            THEN TRY_CAST(regexp_extract(fecha_consulta, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})($|[ T])', 1) AS DATE)
       END AS consultation_date,
       specialty, placed_by AS doctor_id, closure AS closure_json,
       (FROM run_time) AS _ingested_at, 'consultas_dummy.csv' AS _source_file
FROM consultas
