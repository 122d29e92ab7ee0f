-- After each reading, the hottest reading of its sensor so far in (timestamp, seq) order:
-- NaN ranks lowest, the later reading wins a tie. The winner is the last row so far that
-- reached the running maximum; while every reading so far is NaN it is the reading itself.
-- NaN is tested through its text form, which Parquet statistics cannot prune.
WITH r AS (
  SELECT DISTINCT ON (seq) id, timestamp, temperature, seq FROM readings
  WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
),
m AS (
  SELECT *, max(CASE WHEN lower(CAST(temperature AS VARCHAR)) = 'nan' THEN NULL ELSE temperature END)
              OVER (PARTITION BY id ORDER BY timestamp, seq ROWS UNBOUNDED PRECEDING) AS top
  FROM r
),
w AS (
  SELECT *, last_value(CASE WHEN temperature = top THEN seq END IGNORE NULLS)
              OVER (PARTITION BY id ORDER BY timestamp, seq ROWS UNBOUNDED PRECEDING) AS winner
  FROM m
)
SELECT w.id, coalesce(b.timestamp, w.timestamp) AS timestamp, coalesce(b.temperature, w.temperature) AS temperature
FROM w LEFT JOIN r b ON b.seq = w.winner
