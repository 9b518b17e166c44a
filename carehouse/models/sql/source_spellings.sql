-- The codes as claims and the catalog write them.
SELECT cie10 AS raw_code FROM claims UNION SELECT code FROM pathologies
