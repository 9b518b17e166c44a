-- All dates and amounts of each claim, and the cells that could not be read.
-- uses: claim_rows
SELECT claim_id, occurrence_date, payment_date, first_expense_date, month_end_date,
       incurred, paid, coinsurance, vat, deductible,
       concat_ws(',',
           if(fecha_ocurrido IS NOT NULL AND occurrence_date IS NULL, 'fecha_ocurrido', NULL),
           if(fecha_pago IS NOT NULL AND payment_date IS NULL, 'fecha_pago', NULL),
           if(fecha_primergasto IS NOT NULL AND first_expense_date IS NULL, 'fecha_primergasto', NULL),
           if(ocurrido IS NOT NULL AND incurred IS NULL, 'ocurrido', NULL),
           if(pagos IS NOT NULL AND paid IS NULL, 'pagos', NULL),
           if(coaseguro IS NOT NULL AND coinsurance IS NULL, 'coaseguro', NULL),
           if(ivarec IS NOT NULL AND vat IS NULL, 'ivarec', NULL),
           if(deducible IS NOT NULL AND deductible IS NULL, 'deducible', NULL),
           if(mes_cont IS NOT NULL AND month_end_date IS NULL, 'mes_cont', NULL)) AS failed_columns
FROM claim_rows
