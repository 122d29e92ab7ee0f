-- Health of each sensor: what it sent, what was missing or late, and its longest silence.
WITH r AS (SELECT DISTINCT ON (seq) seq, id, timestamp, temperature FROM readings),
newest AS (
  SELECT seq, timestamp < max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS late
  FROM r WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
),
gaps AS (
  SELECT r.*, coalesce(late, false) AS late,
         CASE WHEN timestamp IS NOT NULL THEN timestamp - lag(timestamp) OVER (PARTITION BY id, timestamp IS NULL ORDER BY timestamp) END AS gap
  FROM r LEFT JOIN newest USING (seq)
)
SELECT id, count(*) AS readings, count(*) FILTER (timestamp IS NULL) AS without_time,
       count(*) FILTER (temperature IS NULL OR CAST(temperature AS VARCHAR) = 'nan') AS without_temperature,
       count(*) FILTER (late) AS late, min(timestamp) AS first_seen, max(timestamp) AS last_seen, max(gap) AS longest_silence_ms
FROM gaps GROUP BY id
