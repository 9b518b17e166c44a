-- Each member's unbroken runs of covered days. A spell opens on a start day whose eve is uncovered.
-- uses: silver_terms
WITH usable AS (
    FROM silver_terms WHERE member_id IS NOT NULL AND start_date < end_date
), openings AS (
    SELECT DISTINCT member_id, start_date AS spell_start FROM usable t
    WHERE NOT EXISTS (FROM usable o
                      WHERE o.member_id = t.member_id AND o.start_date < t.start_date AND o.end_date >= t.start_date)
)
SELECT t.member_id, spell_start, max(end_date) AS spell_end, spell_end - spell_start AS covered_days,
       count(DISTINCT term_id) AS term_count,
       spell_start - lag(max(end_date)) OVER (PARTITION BY t.member_id ORDER BY spell_start) AS gap_days
FROM usable t ASOF JOIN openings o ON o.member_id = t.member_id AND t.start_date >= o.spell_start
GROUP BY t.member_id, spell_start
