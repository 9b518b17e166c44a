-- The values that block a strict build of silver.
WITH visits AS (
    SELECT fecha_consulta AS text,
           TRY_CAST(regexp_extract(text, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})($|[ T])', 1) AS DATE) IS NULL
               OR trim(text, ' ') LIKE '0000%' AS is_bad
    FROM consultas
), numbers AS (
    SELECT numcertificado::VARCHAR AS text, numcertificado NOT BETWEEN -2147483648 AND 2147483647 AS is_bad FROM claims
), counted(table_name, column_name, checked, bad_rows, first_bad_value) AS (
    SELECT 'silver_consultas', 'fecha_consulta', count(text), count(text) FILTER (is_bad), min(text) FILTER (is_bad)
    FROM visits
    UNION ALL
    SELECT 'silver_claims', 'numcertificado', count(text), count(text) FILTER (is_bad), min(text) FILTER (is_bad)
    FROM numbers
)
SELECT *, bad_rows = 0 AS written FROM counted
