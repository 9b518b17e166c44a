-- The fact of the new records alone, numbered after the stored rows.
-- uses: stored_fact_size, claims=new_claims, consultas=new_consultas, terms=new_terms, fact_interacciones_clinicas
SELECT interaction_key + (FROM stored_fact_size) AS interaction_key, interaction_type, interaction_id, member_id,
       certificate_number, interaction_date, specialty, doctor_id, cie10_code
FROM fact_interacciones_clinicas
