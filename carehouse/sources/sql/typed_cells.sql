-- Each delivered field with the types that it would fit; null for an empty field.
-- uses: delivery_cells
SELECT *, regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') AS is_double,
       regexp_full_match(value, '-?[0-9]+') AND (value IS NULL OR TRY_CAST(value AS BIGINT) IS NOT NULL) AS is_bigint,
       is_bigint AND (value IS NULL OR TRY_CAST(value AS INTEGER) IS NOT NULL) AS is_int,
       regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND value NOT LIKE '0000%'
           AND (value IS NULL OR TRY_CAST(value AS DATE) IS NOT NULL) AS is_date
FROM delivery_cells JOIN (SELECT file_id, feed FROM deliveries) USING (file_id)
