-- Members with their age group.
-- uses: silver_members
SELECT member_id AS member_key, member_id, certificate_number, full_name, email, age,
       CASE WHEN age < 65 THEN '<65' WHEN age < 75 THEN '65-74' WHEN age < 85 THEN '75-84' ELSE '85+' END AS age_group,
       birth_date, city, gender, _ingested_at
FROM silver_members
