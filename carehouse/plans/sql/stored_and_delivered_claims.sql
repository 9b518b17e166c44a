-- The stored claims, which have no file, followed by the delivered ones.
-- uses: delivered_claims_load
SELECT * FROM claims UNION ALL BY NAME SELECT * FROM delivered_claims_load
