-- How well each link between the sources resolves.
WITH sides(link, is_child, value) AS (
    SELECT 'terms.certificate_number', true, certificate_number::VARCHAR FROM terms
    UNION ALL SELECT 'terms.certificate_number', false, id::VARCHAR FROM certificates
    UNION ALL SELECT 'consultas.certificate_number', true, certificate_number::VARCHAR FROM consultas
    UNION ALL SELECT 'consultas.certificate_number', false, id::VARCHAR FROM certificates
    UNION ALL SELECT 'claims.numcertificado', true, numcertificado::VARCHAR FROM claims
    UNION ALL SELECT 'claims.numcertificado', false, numero_certificado::VARCHAR FROM certificates
    UNION ALL SELECT 'claims.cie10', true, cie10 FROM claims
    UNION ALL SELECT 'claims.cie10', false, code FROM pathologies
    UNION ALL SELECT unnest(['terms.certificate_number', 'consultas.certificate_number', 'claims.numcertificado',
                             'claims.cie10']), false, NULL
), counted AS (
    SELECT *, count(value) FILTER (NOT is_child) OVER (PARTITION BY link, value) AS parents,
           count(value) FILTER (is_child) OVER (PARTITION BY link, value) AS children
    FROM sides
)
SELECT link, count(*) FILTER (is_child) AS child_rows, count(*) FILTER (is_child AND value IS NULL) AS null_rows,
       count(value) FILTER (is_child AND parents > 0) AS matched_rows, count(value) FILTER (parents = 0) AS orphan_rows,
       count(value) FILTER (is_child AND parents > 1) AS ambiguous_rows,
       count(DISTINCT value) FILTER (parents = 0) AS orphan_keys,
       count(DISTINCT value) FILTER (children = 0) AS unused_parent_keys
FROM counted
GROUP BY link
