-- The first 50 catalog entries as lines of text.
WITH entries AS (
    SELECT '- ' || code || ': ' || coalesce(name, 'None') AS line, row_number() OVER (ORDER BY code, name) AS place
    FROM (SELECT DISTINCT code, name FROM pathologies WHERE code IS NOT NULL)
)
SELECT count(*) AS catalog_entries, count(*) FILTER (place <= 50) AS lines,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (place <= 50), '') AS context
FROM entries
