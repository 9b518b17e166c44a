-- Each field of each delivered file as written, with the separator or line end that follows it.
WITH files AS (
    SELECT file_id, if(feed = 'consultas', ';', ',') AS separator,
           regexp_replace(csv_text, '^\x{FEFF}', '') || chr(13) || chr(10) AS body
    FROM deliveries
    WHERE feed IN ('certificates', 'terms', 'consultas', 'claims')
), split AS (
    SELECT *, regexp_extract_all(body, replace('("([^"]|"")*"|[^"@\n]*?)(@|\r\n|\n)', '@', separator)) AS tokens
    FROM files
)
SELECT file_id, array_to_string(tokens, '') = body AS well_quoted,
       generate_subscripts(tokens, 1) AS token_no, unnest(tokens) AS token
FROM split
