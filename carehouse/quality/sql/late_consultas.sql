-- The consultations dated before one with a lower id.
-- uses: silver_consultas
SELECT consulta_id, member_id, consultation_date,
       max(consultation_date) OVER (ORDER BY consulta_id RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS watermark_date,
       watermark_date - consultation_date AS days_late
FROM silver_consultas
QUALIFY days_late > 0
