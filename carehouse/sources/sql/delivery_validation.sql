-- The status of each delivered file.
-- uses: typed_cells, feed_columns
WITH shapes AS (
    SELECT file_id, bool_and(well_quoted) AND coalesce(min(width) = max(width), true) AS readable,
           coalesce(max(record_no), 0) AS records
    FROM (FROM delivery_cells UNION ALL BY NAME FROM delivery_tokens)
    GROUP BY ALL
), declared AS (
    SELECT file_id, count(*) FILTER (record_no = 0) AS headings, count(DISTINCT name) AS names,
           bool_and(CASE WHEN name IN ('id', 'certificate_number', 'numero_certificado', 'numcertificado')
                         THEN is_bigint
                         WHEN name = 'edad' THEN is_int
                         WHEN name IN ('fecha_nacimiento', 'fecha_inicio_vigencia', 'fecha_fin_periodo') THEN is_date
                    END) FILTER (record_no > 0) AS values_fit
    FROM typed_cells JOIN feed_columns USING (feed, name)
    GROUP BY ALL
)
SELECT file_id, feed, file_name,
       CASE WHEN wanted IS NULL THEN 'unknown_feed'
            WHEN NOT readable THEN 'malformed'
            WHEN records = 0 THEN 'empty'
            WHEN headings IS DISTINCT FROM wanted OR names <> wanted THEN 'bad_header'
            WHEN NOT values_fit THEN 'bad_value'
            WHEN file_id > min(file_id) OVER (PARTITION BY feed, file_name, csv_text) THEN 'repeat'
            ELSE 'ok'
       END AS status,
       if(readable, records, NULL) AS record_count
FROM deliveries
LEFT JOIN (SELECT feed, count(*) AS wanted FROM feed_columns GROUP BY ALL) USING (feed)
LEFT JOIN shapes USING (file_id)
LEFT JOIN declared USING (file_id)
