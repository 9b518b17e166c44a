-- Every catalog entry with the statistics of its exact code.
-- uses: run_time, silver_members, age_at_diagnosis
WITH per_code AS (
    SELECT cie10_code AS code, count(DISTINCT member_id) AS patients, count(member_id) AS occurrences,
           round(sum(age) * 10 / count(age)) / 10 AS mean_age, min(age) AS youngest, max(age) AS oldest,
           min(diagnosis_date) AS earliest, max(diagnosis_date) AS latest
    FROM age_at_diagnosis LEFT JOIN silver_members USING (member_id)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY code, name) AS diagnosis_key, code AS cie10_code, name AS diagnosis_name,
       left(code, 1) AS cie10_category, coalesce(patients, 0) AS total_patients,
       coalesce(occurrences, 0) AS total_occurrences, mean_age AS avg_age_at_diagnosis,
       youngest AS min_age_at_diagnosis, oldest AS max_age_at_diagnosis,
       earliest AS first_occurrence_date, latest AS last_occurrence_date, (FROM run_time) AS _created_at
FROM (SELECT DISTINCT code, name FROM pathologies WHERE code IS NOT NULL) LEFT JOIN per_code USING (code)
