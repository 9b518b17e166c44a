-- Every text in a claim's date columns, with the day that it means.
WITH texts AS (
    SELECT DISTINCT unnest([fecha_ocurrido, fecha_pago, fecha_primergasto, mes_cont]) AS text FROM claims
), cells AS (
    SELECT text, trim(text, ' ') AS cell, round(TRY_CAST(text AS DOUBLE)) AS serial FROM texts
)
SELECT text,
       CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND serial BETWEEN DATE '0001-01-01' - DATE '1899-12-30' AND DATE '9999-12-31' - DATE '1899-12-30'
            THEN DATE '1899-12-30' + CAST(serial AS INTEGER)
            WHEN regexp_full_match(cell, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND cell NOT LIKE '%/0000'
            THEN CAST(try_strptime(cell, '%d/%m/%Y') AS DATE)
       END AS day
FROM cells
