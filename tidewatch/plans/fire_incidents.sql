-- Fire alerts by sensor and uninterrupted period of high smoke.
WITH r AS (
  SELECT DISTINCT ON (seq) seq, id, timestamp, temperature FROM readings
  WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
),
c AS (
  SELECT DISTINCT ON (seq) seq, timestamp, level FROM smoke_levels
  WHERE timestamp IS NOT NULL AND level IN ('LOW', 'HIGH')
),
held AS (
  SELECT timestamp AS t, level FROM c QUALIFY row_number() OVER (PARTITION BY timestamp ORDER BY seq DESC) = 1
),
changes AS (SELECT t, level FROM held QUALIFY level IS DISTINCT FROM lag(level) OVER (ORDER BY t)),
periods AS (SELECT level, t AS high_from, lead(t) OVER (ORDER BY t) AS high_until FROM changes)
SELECT id, high_from, high_until, min(timestamp) AS first_alert, max(timestamp) AS last_alert, count(*) AS alerts,
       max(temperature) AS max_temperature
FROM r JOIN periods ON timestamp >= high_from AND timestamp < coalesce(high_until, 9223372036854775807)
WHERE level = 'HIGH' AND temperature > 100 AND NOT isnan(temperature)
GROUP BY id, high_from, high_until
