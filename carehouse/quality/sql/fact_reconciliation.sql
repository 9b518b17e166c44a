-- The fact's row counts and grain against its sources.
-- uses: fact_interacciones_clinicas
WITH expected(interaction_type, source_rows) AS (
    SELECT 'CONSULTA', count(*) FROM consultas
    UNION ALL SELECT 'SINIESTRO', count(*) FROM claims
    UNION ALL SELECT 'INICIO_MEMBRESIA', count(*) FROM terms
), found AS (
    SELECT *, count(*) OVER (PARTITION BY interaction_type, interaction_id) AS times FROM fact_interacciones_clinicas
)
SELECT interaction_type, source_rows, count(interaction_key) AS fact_rows, fact_rows - source_rows AS extra_rows,
       count(DISTINCT interaction_id) FILTER (times > 1) AS repeated_ids,
       count(interaction_key) - count(interaction_id) AS null_ids,
       extra_rows = 0 AND repeated_ids = 0 AND null_ids = 0 AS passed
FROM expected LEFT JOIN found USING (interaction_type)
GROUP BY interaction_type, source_rows
