-- Members under standard names, with their age in 2025.
-- uses: run_time
SELECT id AS member_id, nombre AS full_name, email, 2025 - year(fecha_nacimiento) AS age, ciudad AS city,
       fecha_nacimiento AS birth_date, numero_certificado AS certificate_number, sexo AS gender,
       (FROM run_time) AS _ingested_at, 'certificate_dummy.csv' AS _source_file
FROM certificates
