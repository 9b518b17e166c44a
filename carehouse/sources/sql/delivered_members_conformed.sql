-- The records of the accepted member files under standard names.
-- uses: accepted_records
WITH extras AS (
    SELECT file_id, record_no,
           list_sort(list(lower(trim(regexp_replace(regexp_replace(heading, '([a-z])([A-Z])', '\1_\2', 'g'),
                                                    '[^A-Za-z0-9]+', '_', 'g'), '_')) || '=' || value)) AS entries
    FROM delivery_cells
    WHERE value IS NOT NULL AND name NOT IN (SELECT name FROM feed_columns WHERE feed = 'certificates')
    GROUP BY ALL
)
SELECT file_id, record_no, cell['id']::BIGINT AS member_id, cell['numero_certificado']::BIGINT AS certificate_number,
       cell['fecha_nacimiento']::DATE AS birth_date,
       nullif(concat_ws(', ', nullif(trim(cell['nombre'], ' '), ''), nullif(trim(cell['ciudad'], ' '), '')), '')
           AS member_label,
       coalesce(entries, []) AS extra_fields
FROM accepted_records LEFT JOIN extras USING (file_id, record_no)
WHERE feed = 'certificates'
