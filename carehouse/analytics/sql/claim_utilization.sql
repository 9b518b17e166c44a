-- Claims and their cost by cause and provider.
-- uses: claim_rows
SELECT causa AS cause, clasf_prov AS provider_classification, count(*) AS claim_rows,
       count(DISTINCT claim_id) AS claims, count(DISTINCT certificate_number) AS claimants,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS paid_total,
       avg(payment_date - occurrence_date) AS mean_days_to_payment,
       max(payment_date - occurrence_date) AS max_days_to_payment
FROM claim_rows
GROUP BY ALL
