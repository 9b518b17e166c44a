-- Each registration with the lowest id that a chain of shared numbers and addresses leads to.
WITH RECURSIVE links AS (
    SELECT a.id, b.id AS other FROM certificates a JOIN certificates b USING (numero_certificado)
    UNION
    SELECT a.id, b.id FROM certificates a
    JOIN certificates b ON nullif(lower(trim(a.email, ' ')), '') = lower(trim(b.email, ' '))
), reachable(member_id, other) AS (
    SELECT id, id FROM certificates
    UNION
    SELECT r.member_id, l.other FROM reachable r JOIN links l ON l.id = r.other
)
SELECT member_id, min(other) AS person_id, count(*) AS registrations, member_id = min(other) AS is_primary
FROM reachable
GROUP BY member_id
