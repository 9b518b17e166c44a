-- The first delivered record of each claim id that is not stored.
-- uses: delivered_claims_load
SELECT * FROM delivered_claims_load ANTI JOIN claims USING (siniestro)
WHERE siniestro IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY siniestro ORDER BY file_id, record_no) = 1
