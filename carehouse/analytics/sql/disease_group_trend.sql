-- Diagnoses, patients and first-time patients per disease group and quarter.
-- uses: clean_diagnoses
SELECT code_group, year(diagnosis_date) AS year, quarter(diagnosis_date) AS quarter, count(*) AS diagnoses,
       count(DISTINCT member_id) AS patients,
       count(DISTINCT member_id) FILTER (diagnosis_date = earliest) AS new_patients, avg(age_at_diagnosis) AS mean_age
FROM (SELECT *, min(diagnosis_date) OVER (PARTITION BY code_group, member_id) AS earliest FROM clean_diagnoses)
WHERE diagnosis_date IS NOT NULL
GROUP BY ALL
