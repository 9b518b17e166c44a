-- The records of the accepted claim files.
-- uses: accepted_records
SELECT file_id, record_no, cell['siniestro'] AS siniestro, cell['state'] AS state, cell['cie10'] AS cie10,
       cell['diagnosis'] AS diagnosis, cell['fecha_ocurrido'] AS fecha_ocurrido, cell['fecha_pago'] AS fecha_pago,
       cell['fecha_primergasto'] AS fecha_primergasto, cell['ocurrido'] AS ocurrido, cell['pagos'] AS pagos,
       cell['coaseguro'] AS coaseguro, cell['ivarec'] AS ivarec, cell['deducible'] AS deducible,
       cell['causa'] AS causa, cell['cve_mes'] AS cve_mes, cell['mes_cont'] AS mes_cont,
       cell['tipo_pago'] AS tipo_pago, cell['clasf_prov'] AS clasf_prov,
       cell['numcertificado']::BIGINT AS numcertificado, stamp AS _ingested_at, file_name AS _source_file
FROM accepted_records
WHERE feed = 'claims'
