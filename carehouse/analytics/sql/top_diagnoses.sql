-- The ten catalog codes with most patients in each age group and gender.
-- uses: age_at_diagnosis, dim_members
WITH counted AS (
    SELECT age_group, gender, cie10_code, min(name) AS diagnosis_name, count(DISTINCT member_id) AS patients
    FROM age_at_diagnosis JOIN dim_members USING (member_id) JOIN pathologies ON code = cie10_code
    GROUP BY ALL
)
SELECT age_group, gender,
       (row_number() OVER (PARTITION BY age_group, gender ORDER BY patients DESC, cie10_code))::INTEGER AS rank_no,
       cie10_code, diagnosis_name, patients
FROM counted
QUALIFY rank_no <= 10
