-- Whether a term covered each claim.
-- uses: claims_with_coverage
SELECT claim_id, certificate_number, occurrence_date,
       CASE WHEN NOT EXISTS (FROM certificates WHERE numero_certificado = certificate_number) THEN 'unknown_certificate'
            WHEN occurrence_date IS NULL THEN 'no_date'
            WHEN term_id IS NULL THEN 'uncovered'
            ELSE 'covered'
       END AS coverage,
       term_id
FROM claims_with_coverage
