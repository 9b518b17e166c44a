-- From joining to a first consultation and on to a claim, per joining year.
-- uses: fact_interacciones_clinicas
WITH days AS (
    SELECT member_id, min(interaction_date) FILTER (interaction_type = 'INICIO_MEMBRESIA') AS joining,
           list(interaction_date) FILTER (interaction_type = 'CONSULTA') AS visit_days,
           list(interaction_date) FILTER (interaction_type = 'SINIESTRO') AS claim_days
    FROM fact_interacciones_clinicas
    WHERE member_id IS NOT NULL
    GROUP BY ALL
), visited AS (
    SELECT *, list_min([d FOR d IN visit_days IF d >= joining]) AS visit FROM days WHERE joining IS NOT NULL
), stages AS (
    SELECT *, list_min([d FOR d IN claim_days IF d >= visit]) AS claim FROM visited
)
SELECT year(joining) AS join_year, count(*) AS joined, count(visit) AS consulted, count(claim) AS claimed,
       avg(visit - joining) AS mean_days_to_visit, avg(claim - visit) AS mean_days_to_claim
FROM stages
GROUP BY ALL
