-- Each spelling of a code in the claims, and whether the catalog has it before and after cleaning.
-- uses: spellings=source_spellings, code_forms
SELECT raw_code, normal_code AS cie10_code, well_formed, code_group, row_count AS claims,
       raw_code IN (SELECT code FROM pathologies WHERE code IS NOT NULL) AS matched_before,
       normal_code IN (SELECT f.normal_code FROM pathologies JOIN code_forms f ON f.raw_code = code) AS matched_after
FROM (SELECT cie10 AS raw_code, count(*) AS row_count FROM claims GROUP BY ALL) JOIN code_forms USING (raw_code)
