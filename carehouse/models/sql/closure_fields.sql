-- The fields of the notes that are JSON objects. Repeated keys are left to the tests of the JSON reader.
WITH notes AS (
    SELECT id, closure,
           CASE WHEN json_valid(closure) AND regexp_matches(closure, '^\s*\{') THEN closure END AS note
    FROM consultas
)
SELECT id AS consulta_id,
       CASE WHEN closure IS NULL THEN 'none' WHEN note IS NULL THEN 'text' ELSE 'json' END AS note_format,
       if(json_type(note, '$.motivo') = 'VARCHAR', note ->> '$.motivo', NULL) AS reason,
       if(json_type(note, '$.diagnostico') = 'VARCHAR', note ->> '$.diagnostico', NULL) AS diagnosis,
       if(json_type(note, '$.plan') = 'VARCHAR', note ->> '$.plan', NULL) AS care_plan,
       TRY_CAST(json_extract(note, '$.signos.sistolica')::VARCHAR AS DOUBLE) AS systolic,
       TRY_CAST(json_extract(note, '$.signos.peso_kg')::VARCHAR AS DOUBLE) AS weight_kg,
       CASE WHEN json_type(note, '$.medicamentos') = 'ARRAY'
            THEN [item ->> '$' FOR item IN json_extract(note, '$.medicamentos[*]') IF json_type(item) = 'VARCHAR']
       END AS medications
FROM notes
