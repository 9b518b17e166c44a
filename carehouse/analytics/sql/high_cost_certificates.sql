-- All certificates ranked by the amount paid.
-- uses: claim_rows
WITH totals AS (
    SELECT certificate_number, count(*) AS claim_rows, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS paid_total
    FROM claim_rows
    WHERE certificate_number IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS rank_no, (sum(paid_total) OVER ranking)::DECIMAL(28, 2) AS cumulative_paid,
       cumulative_paid::DOUBLE / nullif(sum(paid_total) OVER (), 0) AS cumulative_share
FROM totals
WINDOW ranking AS (ORDER BY paid_total DESC, certificate_number)
