-- Per sensor and 30 s window, at every 1 s tick e <= window end: readings with time < e + 5 s.
WITH r AS (
  SELECT DISTINCT ON (seq) id, timestamp FROM readings
  WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
),
w AS (
  SELECT id, timestamp, timestamp - (((timestamp % 30000) + 30000) % 30000) + 30000 AS window_end FROM r
),
ticks AS (
  SELECT DISTINCT id, window_end, e
  FROM w, range(window_end - 35000, window_end + 1000, 1000) AS g(e)
)
SELECT t.id, t.window_end, t.e AS eval_time, count(*) AS cnt
FROM ticks t JOIN w ON w.id = t.id AND w.window_end = t.window_end AND w.timestamp < t.e + 5000
GROUP BY 1, 2, 3
