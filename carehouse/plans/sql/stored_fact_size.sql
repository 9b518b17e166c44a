-- How many rows the fact has before anything is appended.
SELECT (SELECT count(*) FROM consultas) + (SELECT count(*) FROM terms) + count(*) AS row_count
FROM claims LEFT JOIN certificates ON numero_certificado = numcertificado
