-- Which kind of interaction follows which, per age group.
-- uses: dim_members, patient_journey
SELECT age_group, previous_type AS from_type, interaction_type AS to_type, count(*) AS transitions,
       count(DISTINCT member_id) AS members, avg(days_since_previous) AS mean_days,
       median(days_since_previous) AS median_days,
       count(*) / sum(count(*)) OVER (PARTITION BY age_group, previous_type) AS probability
FROM patient_journey LEFT JOIN dim_members USING (member_id)
WHERE days_since_previous IS NOT NULL
GROUP BY age_group, previous_type, interaction_type
