-- The default time of a run.
SELECT TIMESTAMPTZ '2025-12-31 06:00:00+00' AS stamp
