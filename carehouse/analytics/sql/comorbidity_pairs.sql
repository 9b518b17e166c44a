-- The pairs of code blocks that at least five members share.
-- uses: clean_diagnoses
WITH blocks AS (
    SELECT *, count(*) OVER (PARTITION BY block) AS patients
    FROM (SELECT DISTINCT member_id, left(normal_code, 3) AS block FROM clean_diagnoses WHERE member_id IS NOT NULL)
)
SELECT a.block AS block_a, b.block AS block_b, count(*) AS patients_both,
       a.patients AS patients_a, b.patients AS patients_b,
       count(*) * (SELECT count(DISTINCT member_id) FROM blocks) / (a.patients * b.patients) AS lift
FROM blocks a JOIN blocks b ON a.member_id = b.member_id AND a.block < b.block
GROUP BY a.block, b.block, a.patients, b.patients
HAVING count(*) >= 5
