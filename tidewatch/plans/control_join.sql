-- Each counted reading with the smoke level in force (latest control row at or before it,
-- highest seq on equal times), LOW before any control row. A range join on validity intervals.
WITH r AS (
  SELECT DISTINCT ON (seq) seq, id, timestamp, temperature FROM readings
  WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
),
c AS (
  SELECT DISTINCT ON (seq) seq, timestamp, level FROM smoke_levels
  WHERE timestamp IS NOT NULL AND level IN ('LOW', 'HIGH')
),
iv AS (
  SELECT level, timestamp AS valid_from,
         coalesce(lead(timestamp) OVER (ORDER BY timestamp, seq), 9223372036854775807) AS valid_until
  FROM c
)
SELECT r.seq, r.id, r.timestamp, r.temperature, coalesce(iv.level, 'LOW') AS level
FROM r LEFT JOIN iv ON r.timestamp >= iv.valid_from AND r.timestamp < iv.valid_until
