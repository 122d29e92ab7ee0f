-- Switches that can open a gate, one per seq, with their exclusive deadline.
SELECT DISTINCT ON (seq) seq, id, timestamp, duration_ms, timestamp + duration_ms AS deadline
FROM switches
WHERE timestamp IS NOT NULL AND duration_ms IS NOT NULL AND duration_ms > 0
