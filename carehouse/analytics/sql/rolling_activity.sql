-- Daily consultations per specialty with their trailing 28 days.
-- uses: silver_consultas
SELECT d.specialty, d.consultation_date, count(*) FILTER (c.consultation_date = d.consultation_date) AS consultations,
       count(*) AS consultations_28d, count(DISTINCT member_id) AS patients_28d
FROM (SELECT DISTINCT specialty, consultation_date FROM silver_consultas) d
JOIN silver_consultas c ON c.specialty IS NOT DISTINCT FROM d.specialty
                       AND c.consultation_date BETWEEN d.consultation_date - 27 AND d.consultation_date
GROUP BY d.specialty, d.consultation_date
