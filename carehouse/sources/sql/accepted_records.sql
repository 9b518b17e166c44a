-- Each record of an accepted file, with its declared fields by name.
-- uses: run_time, delivery_validation
SELECT file_id, record_no, feed, file_name, (FROM run_time) AS stamp, map_from_entries(list((name, value))) AS cell
FROM delivery_validation JOIN delivery_cells USING (file_id) JOIN feed_columns USING (feed, name)
WHERE status = 'ok' AND record_no > 0
GROUP BY file_id, record_no, feed, file_name
