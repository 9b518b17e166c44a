-- Each member's episodes of care.
-- uses: fact_interacciones_clinicas
WITH gaps AS (
    SELECT *, interaction_date - lag(interaction_date) OVER (PARTITION BY member_id ORDER BY interaction_key) AS gap
    FROM fact_interacciones_clinicas
    WHERE interaction_type <> 'INICIO_MEMBRESIA' AND member_id IS NOT NULL AND interaction_date IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 30) OVER (PARTITION BY member_id ORDER BY interaction_key) AS episode_no
    FROM gaps
)
SELECT member_id, episode_no, min(interaction_date) AS start_date, max(interaction_date) AS end_date,
       count(*) FILTER (interaction_type = 'CONSULTA') AS consultations,
       count(*) FILTER (interaction_type = 'SINIESTRO') AS claims, count(DISTINCT cie10_code) AS distinct_codes
FROM numbered
GROUP BY ALL
