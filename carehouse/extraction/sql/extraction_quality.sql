-- Extraction rate and confidence bands per specialty.
-- uses: diagnosis_extraction
SELECT specialty, count(*) AS notes, count(*) FILTER (coded) AS extracted, extracted / notes AS extraction_rate,
       avg(score) FILTER (coded) AS mean_confidence, count(*) FILTER (coded AND score > 80) AS high_band,
       count(*) FILTER (coded AND score BETWEEN 50 AND 80) AS medium_band,
       count(*) FILTER (coded AND score < 50) AS low_band, count(*) FILTER (coded AND score IS NULL) AS unscored
FROM (SELECT specialty, extracted_cie10 <> '' AS coded, confidence_score AS score FROM diagnosis_extraction)
GROUP BY specialty
