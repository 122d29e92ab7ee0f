-- Readings per sensor and 30 s epoch-aligned window.
WITH r AS (
  SELECT DISTINCT ON (seq) * FROM readings
  WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
)
SELECT id, timestamp - (((timestamp % 30000) + 30000) % 30000) + 30000 AS window_end, count(*) AS cnt
FROM r GROUP BY 1, 2
