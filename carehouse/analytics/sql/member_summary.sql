-- Each member's use of care.
-- uses: dim_members, fact_interacciones_clinicas
SELECT m.member_id, age_group, count(*) FILTER (interaction_type = 'INICIO_MEMBRESIA') AS term_rows,
       count(*) FILTER (interaction_type = 'CONSULTA') AS consultation_rows,
       count(*) FILTER (interaction_type = 'SINIESTRO') AS claim_rows,
       count(DISTINCT specialty) AS specialties, count(DISTINCT cie10_code) AS claim_codes,
       coalesce(any_value(paid), 0)::DECIMAL(28, 2) AS paid_total,
       min(interaction_date) AS first_date, max(interaction_date) AS last_date
FROM dim_members m
LEFT JOIN (SELECT certificate_number, sum(paid) AS paid FROM claim_rows GROUP BY ALL) USING (certificate_number)
LEFT JOIN fact_interacciones_clinicas f ON f.member_id = m.member_id
GROUP BY m.member_id, age_group
