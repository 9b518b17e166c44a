-- The first delivered record of each consultation id that is not stored.
-- uses: delivered_consultas_load
SELECT * FROM delivered_consultas_load ANTI JOIN consultas USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, record_no) = 1
