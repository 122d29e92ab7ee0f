-- Switches without a time or a positive duration, once per seq.
SELECT DISTINCT ON (seq) id, timestamp, duration_ms, seq
FROM switches
WHERE timestamp IS NULL OR duration_ms IS NULL OR duration_ms <= 0
