-- Every spelling of a code in `spellings`, with its normal form and disease group.
WITH normalised AS (
    SELECT DISTINCT raw_code,
           regexp_replace(translate(trim(raw_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                          '^([A-Z][0-9]{2})([0-9]{1,2})$', '\1.\2') AS normal_code
    FROM spellings
    WHERE raw_code IS NOT NULL
)
SELECT raw_code, normal_code,
       regexp_full_match(normal_code, '[A-Z][0-9]{2}(\.[0-9]{1,2})?') AS well_formed,
       CASE WHEN NOT well_formed THEN NULL
            WHEN normal_code[1] IN ('A', 'B') THEN 'A-B'
            WHEN normal_code[1] IN ('C', 'D') THEN 'C-D'
            WHEN normal_code[1] IN ('E', 'I', 'J', 'M', 'Z') THEN normal_code[1]
            ELSE 'other'
       END AS code_group
FROM normalised
