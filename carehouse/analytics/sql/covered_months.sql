-- Each member's covered days per calendar month, up to the end of 2025.
-- uses: coverage_spells
WITH months AS (
    SELECT *, unnest(generate_series(date_trunc('month', spell_start), least(spell_end - 1, DATE '2025-12-31'),
                                     INTERVAL 1 MONTH))::DATE AS month_start
    FROM coverage_spells
)
SELECT member_id, month_start,
       sum(least(spell_end, last_day(month_start) + 1) - greatest(spell_start, month_start)) AS days
FROM months
GROUP BY ALL
