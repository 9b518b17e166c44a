-- The inferred-diagnosis fact that the offline model gives.
-- uses: silver_consultas
SELECT consulta_id, member_id, consultation_date, specialty, NULL::VARCHAR AS extracted_diagnosis,
       nullif(regexp_extract(closure_json, '[A-Z][0-9]{2}(\.[0-9])?'), '') AS extracted_cie10,
       if(extracted_cie10 IS NULL, 0, 70) AS confidence_score,
       if(trim(closure_json, ' ') = '', 'the call failed: ValueError: the note is blank',
          'coded by the offline quoted-code model') AS extraction_reasoning,
       _ingested_at AS _extracted_at
FROM silver_consultas
WHERE closure_json IS NOT NULL
