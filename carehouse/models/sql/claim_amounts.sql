-- Every text in a claim's amount columns, with the amount that it means.
WITH texts AS (
    SELECT DISTINCT unnest([ocurrido, pagos, coaseguro, ivarec, deducible]) AS text FROM claims
), cells AS (
    SELECT text, replace(trim(text, ' '), '.', '') AS cell FROM texts
)
SELECT text,
       CASE WHEN regexp_full_match(cell, '-?[0-9]+(,[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(replace(cell, ',', '.') AS DECIMAL(38, 2)) AS DECIMAL(18, 2))
       END AS amount
FROM cells
