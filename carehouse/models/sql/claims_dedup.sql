-- The latest payment of each claim id.
-- uses: claim_rows
SELECT claim_id, certificate_number, cie10_code, occurrence_date, payment_date, paid,
       count(*) OVER (PARTITION BY claim_id) AS copies
FROM claim_rows
WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY payment_date DESC NULLS LAST, state, cie10, diagnosis, fecha_ocurrido, fecha_pago, fecha_primergasto,
             ocurrido, pagos, coaseguro, ivarec, deducible, causa, cve_mes, mes_cont, tipo_pago, clasf_prov,
             numcertificado) = 1
