-- Each claim's last delivered record, or else its latest stored payment.
-- uses: claims=stored_and_delivered_claims, claim_rows
SELECT claim_id, certificate_number, cie10_code, occurrence_date, payment_date, paid,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN bool_or(file_id IS NULL) OVER (PARTITION BY claim_id) THEN 'updated'
            ELSE 'inserted'
       END AS outcome,
       file_id
FROM claim_rows
WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY file_id DESC NULLS LAST, record_no DESC, payment_date DESC NULLS LAST, state, cie10, diagnosis,
             fecha_ocurrido, fecha_pago, fecha_primergasto, ocurrido, pagos, coaseguro, ivarec, deducible, causa,
             cve_mes, mes_cont, tipo_pago, clasf_prov, numcertificado) = 1
