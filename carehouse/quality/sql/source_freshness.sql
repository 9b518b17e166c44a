-- How recent each type of event is, and its last week against the eight before.
-- uses: source_events
SELECT interaction_type, max(interaction_date) FILTER (interaction_date <= DATE '2025-12-31') AS latest_date,
       DATE '2025-12-31' - latest_date AS days_behind,
       count(*) FILTER (interaction_date BETWEEN DATE '2025-12-25' AND DATE '2025-12-31') AS recent_events,
       count(*) FILTER (interaction_date BETWEEN DATE '2025-10-30' AND DATE '2025-12-24') / 8 AS usual_events,
       count(*) FILTER (interaction_date > DATE '2025-12-31') AS future_events,
       count(source_events.interaction_type) - count(interaction_date) AS undated_events
FROM (VALUES ('CONSULTA'), ('SINIESTRO'), ('INICIO_MEMBRESIA')) expected(interaction_type)
LEFT JOIN source_events USING (interaction_type)
GROUP BY interaction_type
