-- The share of each joining cohort that is covered in each later month.
-- uses: covered_months
WITH covered AS (
    SELECT *, min(month_start) OVER (PARTITION BY member_id) AS cohort_month,
           date_diff('month', cohort_month, month_start) AS months_since
    FROM covered_months
), grid AS (
    SELECT cohort_month, count(DISTINCT member_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-12-01'))) AS months_since
    FROM covered
    GROUP BY cohort_month
)
SELECT cohort_month, months_since::INTEGER AS months_since, cohort_size, count(member_id) AS covered_members,
       count(member_id) / cohort_size AS retention
FROM grid LEFT JOIN covered USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
