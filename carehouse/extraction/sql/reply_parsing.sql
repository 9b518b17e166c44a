-- What each logged reply says. Repeated keys are left to the tests of the JSON reader.
WITH unfenced AS (
    SELECT DISTINCT reply_id, consulta_id,
           CASE WHEN contains(reply_text, '```json') THEN regexp_extract(reply_text, '(?s)```json(.*?)(```|$)', 1)
                WHEN contains(reply_text, '```') THEN regexp_extract(reply_text, '(?s)```(.*?)(```|$)', 1)
                ELSE reply_text
           END AS body
    FROM model_replies
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS reply FROM unfenced
)
SELECT reply_id, consulta_id,
       CASE WHEN body IS NULL THEN 'call_failed' WHEN reply IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
       if(json_type(reply, '$.diagnosis_text') = 'VARCHAR', reply ->> '$.diagnosis_text', NULL) AS extracted_diagnosis,
       if(json_type(reply, '$.cie10_code') = 'VARCHAR', reply ->> '$.cie10_code', NULL) AS extracted_cie10,
       CASE WHEN reply IS NULL THEN 0
            WHEN NOT json_exists(reply, '$.confidence') THEN 70
            WHEN regexp_full_match(reply ->> '$.confidence', '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(round(TRY_CAST(reply ->> '$.confidence' AS DOUBLE)) AS INTEGER)
       END AS confidence_score
FROM parsed
