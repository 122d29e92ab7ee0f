-- Counted readings covered by some switch of their sensor: start inclusive, end exclusive.
WITH r AS (
  SELECT DISTINCT ON (seq) seq, id, timestamp, temperature FROM readings
  WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
)
SELECT id, timestamp, temperature FROM r
WHERE EXISTS (
  SELECT 1 FROM switches s
  WHERE s.id = r.id AND s.timestamp IS NOT NULL AND s.duration_ms > 0
    AND s.timestamp <= r.timestamp AND r.timestamp < s.timestamp + s.duration_ms
)
