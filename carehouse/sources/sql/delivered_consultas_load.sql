-- The records of the accepted consultation files.
-- uses: accepted_records
SELECT file_id, record_no, cell['id']::BIGINT AS id, cell['certificate_number']::BIGINT AS certificate_number,
       cell['fecha_consulta'] AS fecha_consulta, cell['specialty'] AS specialty, cell['placed_by'] AS placed_by,
       cell['closure'] AS closure, stamp AS _ingested_at, file_name AS _source_file
FROM accepted_records
WHERE feed = 'consultas'
