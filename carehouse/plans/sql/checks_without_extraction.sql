-- The checks of a warehouse in which no extraction has run.
-- uses: diagnosis_extraction=no_extraction, warehouse_checks
SELECT * FROM warehouse_checks
