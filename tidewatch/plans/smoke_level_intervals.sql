-- Each counted control row holds until the next one in (timestamp, seq) order.
WITH c AS (
  SELECT DISTINCT ON (seq) seq, timestamp, level FROM smoke_levels
  WHERE timestamp IS NOT NULL AND level IN ('LOW', 'HIGH')
)
SELECT seq, level, timestamp AS valid_from, lead(timestamp) OVER (ORDER BY timestamp, seq) AS valid_until
FROM c
