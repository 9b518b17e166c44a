-- How each type of interaction spreads over months, quarters and weekdays.
-- uses: fact_interacciones_clinicas
WITH periods AS (
    SELECT interaction_type, member_id, unnest(['month', 'quarter', 'day_of_week']) AS period_kind,
           unnest([month, quarter(interaction_date), day_of_week]) AS period_no
    FROM fact_interacciones_clinicas
    WHERE interaction_date IS NOT NULL
)
SELECT interaction_type, period_kind, period_no, count(*) AS interactions, count(DISTINCT member_id) AS members,
       count(*) / sum(count(*)) OVER (PARTITION BY interaction_type, period_kind) AS share
FROM periods
GROUP BY interaction_type, period_kind, period_no
