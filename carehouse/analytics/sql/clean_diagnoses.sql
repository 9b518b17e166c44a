-- The diagnoses whose code is well formed once normalised.
-- uses: age_at_diagnosis, spellings=all_spellings, code_forms
SELECT * FROM age_at_diagnosis JOIN code_forms ON raw_code = cie10_code WHERE well_formed
