-- The paid development triangle.
-- uses: claim_rows
WITH settled AS (
    SELECT date_trunc('month', occurrence_date)::DATE AS occurrence_month,
           date_diff('month', occurrence_date, payment_date) AS lag_months, paid, payment_date
    FROM claim_rows
    WHERE payment_date BETWEEN occurrence_date AND DATE '2025-12-31'
), grid AS (
    SELECT occurrence_month, unnest(generate_series(0, max(lag_months))) AS lag_months
    FROM settled
    GROUP BY occurrence_month
)
SELECT occurrence_month, lag_months::INTEGER AS lag_months, count(payment_date) AS payments,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS paid_total,
       coalesce(sum(sum(paid)) OVER (PARTITION BY occurrence_month ORDER BY lag_months), 0)::DECIMAL(28, 2)
           AS cumulative_paid
FROM grid LEFT JOIN settled USING (occurrence_month, lag_months)
GROUP BY occurrence_month, lag_months
