-- Whether each member is covered on the last day of 2025.
WITH judged AS (
    SELECT *, fecha_inicio_vigencia <= DATE '2025-12-31' AND fecha_fin_periodo > DATE '2025-12-31' AS active FROM terms
)
SELECT m.id AS member_id, count(*) FILTER (active) > 0 AS is_active, count(DISTINCT t.id) AS total_terms,
       count(DISTINCT t.id) FILTER (active) AS active_terms, max(fecha_fin_periodo) FILTER (active) AS active_until
FROM certificates m LEFT JOIN judged t ON t.certificate_number = m.id
GROUP BY m.id
