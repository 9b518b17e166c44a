-- Each raw claim beside its typed dates and amounts.
-- uses: claim_dates, claim_amounts
SELECT c.*, siniestro AS claim_id, numcertificado AS certificate_number, cie10 AS cie10_code,
       (SELECT day FROM claim_dates WHERE text = fecha_ocurrido) AS occurrence_date,
       (SELECT day FROM claim_dates WHERE text = fecha_pago) AS payment_date,
       (SELECT day FROM claim_dates WHERE text = fecha_primergasto) AS first_expense_date,
       (SELECT day FROM claim_dates WHERE text = mes_cont) AS month_end_date,
       (SELECT amount FROM claim_amounts WHERE text = ocurrido) AS incurred,
       (SELECT amount FROM claim_amounts WHERE text = pagos) AS paid,
       (SELECT amount FROM claim_amounts WHERE text = coaseguro) AS coinsurance,
       (SELECT amount FROM claim_amounts WHERE text = ivarec) AS vat,
       (SELECT amount FROM claim_amounts WHERE text = deducible) AS deductible
FROM claims c
