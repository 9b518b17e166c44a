-- Each field of each delivered file with its record, which is 0 for the header, and its column name.
-- uses: delivery_tokens
WITH lined AS (
    SELECT *, regexp_replace(token, '(\r\n|[\n,;])$', '') AS written,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM delivery_tokens
), filled AS (
    FROM lined QUALIFY written <> '' OR count(*) OVER (PARTITION BY file_id, line_no) > 1
), placed AS (
    SELECT file_id, well_quoted, dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
           row_number() OVER (PARTITION BY file_id, line_no ORDER BY token_no) AS place,
           count(*) OVER (PARTITION BY file_id, line_no) AS width,
           if(starts_with(written, '"'), replace(written[2:-2], '""', '"'), written) AS text
    FROM filled
)
SELECT *, nullif(text, '') AS value,
       first_value(text) OVER (PARTITION BY file_id, place ORDER BY record_no) AS heading, lower(heading) AS name
FROM placed
