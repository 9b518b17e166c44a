-- Each doctor's work per year.
-- uses: silver_consultas
WITH visits AS (
    SELECT *, count(specialty) OVER (PARTITION BY doctor_id, year(consultation_date), specialty) AS in_specialty
    FROM silver_consultas
)
SELECT doctor_id, year(consultation_date) AS year, count(*) AS consultations, count(DISTINCT member_id) AS patients,
       count(DISTINCT consultation_date) AS working_days,
       count(*) FILTER (trim(closure_json, ' ') <> '') / count(*) AS noted_share,
       first(specialty ORDER BY in_specialty DESC, specialty) AS main_specialty
FROM visits
GROUP BY ALL
