-- Alerts for readings above 100 F while the smoke level in force is HIGH.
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
SELECT 'Risk of fire! (' || r.id || ', ' || CAST(r.timestamp AS VARCHAR) || ', ' || CAST(r.temperature AS VARCHAR) || ')' AS message,
       r.timestamp
FROM r JOIN iv ON r.timestamp >= iv.valid_from AND r.timestamp < iv.valid_until
WHERE iv.level = 'HIGH' AND r.temperature > 100 AND NOT isnan(r.temperature)
