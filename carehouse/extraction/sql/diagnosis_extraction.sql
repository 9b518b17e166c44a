-- Each note with the answer of its latest call.
-- uses: silver_consultas, numbered_calls
SELECT consulta_id, member_id, consultation_date, specialty, extracted_diagnosis, extracted_cie10,
       if(status IS NULL, 0, confidence_score) AS confidence_score,
       CASE status WHEN 'ok' THEN 'coded by recorded model replies'
                   WHEN 'call_failed' THEN concat_ws(': ', 'the call failed', error_text)
                   WHEN 'unreadable' THEN 'the reply was not one JSON object'
                   ELSE 'no reply was received'
       END AS extraction_reasoning,
       _ingested_at AS _extracted_at
FROM silver_consultas LEFT JOIN (FROM numbered_calls WHERE call_no = calls) USING (consulta_id)
WHERE closure_json IS NOT NULL
