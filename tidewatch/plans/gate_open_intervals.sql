-- Maximal open intervals per sensor: the union of [timestamp, timestamp + duration_ms).
WITH s AS (
  SELECT DISTINCT ON (seq) seq, id, timestamp AS a, timestamp + duration_ms AS b FROM switches
  WHERE timestamp IS NOT NULL AND duration_ms IS NOT NULL AND duration_ms > 0
),
flagged AS (
  SELECT *, CASE WHEN a > max(b) OVER (PARTITION BY id ORDER BY a, b, seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 1
                 WHEN max(b) OVER (PARTITION BY id ORDER BY a, b, seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL THEN 1
                 ELSE 0 END AS starts
  FROM s
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY a, b, seq ROWS UNBOUNDED PRECEDING) AS island
  FROM flagged
)
SELECT id, min(a) AS open_from, max(b) AS open_until FROM numbered GROUP BY id, island
