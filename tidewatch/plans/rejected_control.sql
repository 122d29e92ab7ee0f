-- Smoke-level rows without a time or with a level other than exactly LOW or HIGH, once per seq.
SELECT DISTINCT ON (seq) timestamp, level, seq
FROM smoke_levels
WHERE timestamp IS NULL OR level IS NULL OR level NOT IN ('LOW', 'HIGH')
