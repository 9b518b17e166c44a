-- Each note after at most three attempts, stopping at the first readable answer.
-- uses: numbered_calls
WITH last_used AS (
    FROM numbered_calls
    WHERE call_no <= 3
    QUALIFY call_no = coalesce(min(call_no) FILTER (status = 'ok') OVER (PARTITION BY consulta_id), least(calls, 3))
)
SELECT consulta_id, coalesce(call_no, 0)::INTEGER AS attempts, coalesce(status, 'pending') AS status,
       extracted_diagnosis, extracted_cie10, if(call_no IS NULL, 0, confidence_score) AS confidence_score
FROM (SELECT DISTINCT id AS consulta_id FROM consultas WHERE closure IS NOT NULL)
LEFT JOIN last_used USING (consulta_id)
