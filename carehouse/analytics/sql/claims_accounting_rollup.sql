-- The claim amounts by accounting month and province, with subtotals.
-- uses: claim_rows
SELECT CASE grouping(cve_mes, state) WHEN 0 THEN 'state' WHEN 1 THEN 'month' ELSE 'all' END AS total_level,
       cve_mes AS accounting_month, state, count(*) AS claim_rows,
       coalesce(sum(incurred), 0)::DECIMAL(28, 2) AS incurred, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS paid,
       coalesce(sum(coinsurance), 0)::DECIMAL(28, 2) AS coinsurance, coalesce(sum(vat), 0)::DECIMAL(28, 2) AS vat,
       coalesce(sum(deductible), 0)::DECIMAL(28, 2) AS deductible
FROM claim_rows
GROUP BY ROLLUP (cve_mes, state)
