-- Each type of interaction per quarter, against the same quarter a year before.
-- uses: fact_interacciones_clinicas
WITH quarters AS (
    SELECT interaction_type, year, quarter(interaction_date) AS quarter, count(*) AS interactions,
           count(DISTINCT member_id) AS members
    FROM fact_interacciones_clinicas
    WHERE interaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT q.*, q.interactions / earlier.interactions - 1 AS yearly_growth
FROM quarters q
LEFT JOIN quarters earlier
       ON earlier.interaction_type = q.interaction_type AND earlier.quarter = q.quarter AND earlier.year = q.year - 1
