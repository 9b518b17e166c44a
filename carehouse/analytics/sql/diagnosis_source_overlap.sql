-- Claims and notes compared as sources of each code.
-- uses: clean_diagnoses
WITH patients AS (
    SELECT normal_code, member_id, string_agg(DISTINCT origin, '+' ORDER BY origin) AS origins,
           min(diagnosis_date) FILTER (origin = 'claim') - min(diagnosis_date) FILTER (origin = 'note') AS lead_days
    FROM clean_diagnoses
    WHERE member_id IS NOT NULL
    GROUP BY ALL
)
SELECT normal_code AS cie10_code, count(*) FILTER (origins = 'claim') AS claim_only,
       count(*) FILTER (origins = 'note') AS note_only, count(*) FILTER (origins = 'claim+note') AS both_sources,
       count(*) FILTER (lead_days > 0) AS note_first, avg(lead_days) FILTER (lead_days > 0) AS mean_lead_days
FROM patients
GROUP BY ALL
