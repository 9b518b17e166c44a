-- The fact's rows that break a foreign key.
-- uses: fact_interacciones_clinicas
SELECT interaction_type, interaction_id, member_id, certificate_number, interaction_date,
       if(interaction_type = 'SINIESTRO', 'certificate_number', 'member_id') AS broken_key
FROM fact_interacciones_clinicas ANTI JOIN certificates ON id = member_id
WHERE coalesce(member_id, certificate_number) IS NOT NULL
