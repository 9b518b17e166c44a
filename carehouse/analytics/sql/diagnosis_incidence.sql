-- Patients per 1,000 members for each code and age group.
-- uses: age_at_diagnosis, dim_members
SELECT cie10_code, age_group, count(*) AS occurrences, count(DISTINCT member_id) AS patients, members,
       1000 * patients / members AS per_1000
FROM age_at_diagnosis
JOIN (SELECT member_id, age_group, count(*) OVER (PARTITION BY age_group) AS members FROM dim_members) USING (member_id)
GROUP BY cie10_code, age_group, members
