-- Readings without a time or a temperature, unchanged, once per seq.
SELECT DISTINCT ON (seq) id, timestamp, temperature, seq
FROM readings
WHERE timestamp IS NULL OR temperature IS NULL
