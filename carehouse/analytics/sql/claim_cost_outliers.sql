-- The payments far above what is usual for their code.
-- uses: claim_rows, spellings=source_spellings, code_forms
WITH usable AS (
    SELECT claim_id, normal_code AS cie10_code, clasf_prov AS provider_classification, paid
    FROM claim_rows JOIN code_forms ON raw_code = cie10
    WHERE well_formed AND paid > 0
), usual AS (
    SELECT cie10_code, list(paid ORDER BY paid)[(count(*) + 3) // 4] AS lower_quartile,
           list(paid ORDER BY paid)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM usable
    GROUP BY cie10_code
    HAVING count(*) >= 20
)
SELECT * FROM usable JOIN usual USING (cie10_code)
WHERE paid > upper_quartile + 3 * (upper_quartile::DECIMAL(28, 2) - lower_quartile)
