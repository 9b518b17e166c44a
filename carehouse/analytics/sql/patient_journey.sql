-- Each member's history in order.
-- uses: fact_interacciones_clinicas
SELECT member_id, row_number() OVER history AS step_no, interaction_type, interaction_id, interaction_date,
       lag(interaction_type) OVER history AS previous_type,
       interaction_date - lag(interaction_date) OVER history AS days_since_previous,
       interaction_date - first_value(interaction_date) OVER history AS days_since_first
FROM fact_interacciones_clinicas
WHERE member_id IS NOT NULL
WINDOW history AS (PARTITION BY member_id ORDER BY interaction_key)
