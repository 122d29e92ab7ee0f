-- Well-formed smoke-level rows, one per seq, with the UTC event time.
SELECT DISTINCT ON (seq) seq, timestamp, level, epoch_ms(timestamp) AS event_time
FROM smoke_levels
WHERE timestamp IS NOT NULL AND level IN ('LOW', 'HIGH')
