-- The first delivered record of each term id that is not stored.
-- uses: accepted_records
WITH delivered AS (
    SELECT file_id, record_no, cell['id']::BIGINT AS id, cell['certificate_number']::BIGINT AS certificate_number,
           cell['fecha_inicio_vigencia']::DATE AS fecha_inicio_vigencia,
           cell['fecha_fin_periodo']::DATE AS fecha_fin_periodo
    FROM accepted_records
    WHERE feed = 'terms'
)
SELECT * FROM delivered ANTI JOIN terms USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, record_no) = 1
