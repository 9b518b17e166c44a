-- Each claim with the member's latest consultation up to that day.
-- uses: fact_interacciones_clinicas
SELECT f.claim_id, f.member_id, interaction_date AS occurrence_date,
       first(consulta_id ORDER BY consultation_date DESC, consulta_id DESC) AS consulta_id,
       min(interaction_date - consultation_date) AS days_before,
       count(*) FILTER (interaction_date - consultation_date <= 90) AS recent_consultations
FROM fact_interacciones_clinicas f
LEFT JOIN silver_consultas c ON c.member_id = f.member_id AND consultation_date <= interaction_date
WHERE interaction_type = 'SINIESTRO'
GROUP BY interaction_key, f.claim_id, f.member_id, interaction_date
