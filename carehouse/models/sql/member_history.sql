-- Every version of every member with its period of validity.
WITH decisive AS (
    FROM certificate_changes QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
), states AS (
    SELECT *, if(change_type = 'D', 'absent',
                 json_array(nombre, email, ciudad, fecha_nacimiento, numero_certificado, sexo)::VARCHAR) AS state
    FROM (FROM certificates UNION ALL BY NAME FROM decisive)
), turns AS (
    FROM states QUALIFY state <> lag(state, 1, 'absent') OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST) AS valid_to FROM turns
)
SELECT id AS member_id, row_number() OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST) AS version_no,
       nombre AS full_name, email, ciudad AS city, fecha_nacimiento AS birth_date,
       numero_certificado AS certificate_number, sexo AS gender,
       changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE state <> 'absent'
