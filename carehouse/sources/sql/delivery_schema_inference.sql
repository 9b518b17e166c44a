-- The columns and types that each feed's readable files show.
-- uses: delivery_validation
SELECT feed, name AS column_name,
       CASE WHEN bool_and(is_bigint) FILTER (record_no > 0) THEN 'bigint'
            WHEN bool_and(is_double) FILTER (record_no > 0) THEN 'double'
            WHEN bool_and(is_date) FILTER (record_no > 0) THEN 'date'
            ELSE 'string'
       END AS inferred_type,
       count(DISTINCT file_id) AS files, count(value) FILTER (record_no > 0) AS filled_values
FROM typed_cells
WHERE file_id IN (SELECT file_id FROM delivery_validation WHERE record_count IS NOT NULL)
GROUP BY feed, name
