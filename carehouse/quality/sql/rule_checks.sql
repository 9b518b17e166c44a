-- The business rules of the silver tables.
-- uses: silver_members, silver_terms, silver_claims
WITH counted(table_name, rule_name, checked, failures) AS (
    SELECT 'silver_members', 'not_empty', count(*), (count(*) = 0)::BIGINT FROM certificates
    UNION ALL SELECT 'silver_terms', 'not_empty', count(*), (count(*) = 0)::BIGINT FROM terms
    UNION ALL SELECT 'silver_consultas', 'not_empty', count(*), (count(*) = 0)::BIGINT FROM consultas
    UNION ALL SELECT 'silver_claims', 'not_empty', count(*), (count(*) = 0)::BIGINT FROM claims
    UNION ALL SELECT 'silver_diagnosticos', 'not_empty', count(*), (count(*) = 0)::BIGINT FROM pathologies
    UNION ALL SELECT 'silver_members', 'gender_accepted', count(gender), count(*) FILTER (gender NOT IN ('M', 'F'))
              FROM silver_members
    UNION ALL SELECT 'silver_members', 'age_in_range', count(age), count(*) FILTER (age < 65) FROM silver_members
    UNION ALL SELECT 'silver_terms', 'start_before_end', count(duration_days), count(*) FILTER (duration_days <= 0)
              FROM silver_terms
    UNION ALL SELECT 'silver_claims', 'cause_accepted', count(cause),
                     count(*) FILTER (cause NOT IN ('ENFERMEDAD', 'ACCIDENTE'))
              FROM silver_claims
    UNION ALL SELECT 'silver_claims', 'paid_after_occurrence', count(payment_date - occurrence_date),
                     count(*) FILTER (payment_date < occurrence_date)
              FROM silver_claims
)
SELECT *, failures = 0 AS passed FROM counted
