-- Readings more than 5 s behind the newest earlier reading (by seq, any sensor).
WITH r AS (
  SELECT DISTINCT ON (seq) seq, id, timestamp FROM readings
  WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
),
m AS (
  SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM r
)
SELECT seq, id, timestamp, newest - timestamp AS behind_ms FROM m WHERE timestamp < newest - 5000
