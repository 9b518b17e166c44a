-- Each month's covered claims against its exposed membership.
-- uses: covered_months, claims_with_coverage
WITH exposure AS (
    SELECT month_start, count(*) AS covered_members, sum(days) / day(last_day(month_start)) AS member_months
    FROM covered_months JOIN certificates ON id = member_id
    GROUP BY month_start
)
SELECT month_start, covered_members, member_months, count(term_id) AS claim_rows,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS paid_total, paid_total / member_months AS paid_per_member_month
FROM exposure
LEFT JOIN claims_with_coverage ON term_id IS NOT NULL AND date_trunc('month', occurrence_date) = month_start
GROUP BY month_start, covered_members, member_months
