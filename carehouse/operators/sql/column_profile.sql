-- Each column of the tables in `profiled_rows`, which holds every table's rows as JSON and one blank row more.
SELECT table_name, key AS column_name, count(*) - 1 AS row_count, count(*) FILTER (type = 'NULL') - 1 AS null_count,
       count(DISTINCT value::VARCHAR) FILTER (type <> 'NULL') AS distinct_count,
       coalesce(sum(length(value ->> '$')), 0)::BIGINT AS total_chars
FROM profiled_rows, json_each(cells)
GROUP BY ALL
