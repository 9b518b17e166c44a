-- Claims with typed dates and without amounts.
-- uses: run_time, claim_rows
SELECT claim_id, state, cie10_code, diagnosis, occurrence_date, payment_date, causa AS cause,
       tipo_pago AS payment_type, clasf_prov AS provider_classification, certificate_number,
       (FROM run_time) AS _ingested_at, 'claims_dummy.csv' AS _source_file
FROM claim_rows
