-- One row per member, day, specialty and doctor.
-- uses: silver_consultas
SELECT member_id, consultation_date, specialty, doctor_id, consulta_id, closure_json,
       count(*) OVER visit AS copies, count(DISTINCT consulta_id) OVER visit AS distinct_ids
FROM silver_consultas
WHERE member_id IS NOT NULL AND consultation_date IS NOT NULL
WINDOW visit AS (PARTITION BY member_id, consultation_date, specialty, doctor_id)
QUALIFY row_number() OVER (visit ORDER BY closure_json IS NULL, consulta_id, closure_json) = 1
