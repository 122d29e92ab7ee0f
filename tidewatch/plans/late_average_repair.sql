-- One-second averages that were published before all of their readings had arrived.
WITH r AS (
  SELECT DISTINCT ON (seq) seq, id, timestamp, (temperature - 32) * 5 / 9 AS c FROM readings
  WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
),
seen AS (
  SELECT *, CAST(floor(timestamp / 1000) AS BIGINT) * 1000 + 1000 AS stamp,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM r
),
marked AS (SELECT *, coalesce(stamp <= newest - 5000, false) AS missed FROM seen)
SELECT id, stamp AS timestamp, avg(c) FILTER (NOT missed) AS live_temperature, avg(c) AS temperature,
       count(*) FILTER (missed) AS missed
FROM marked GROUP BY id, stamp HAVING count(*) FILTER (missed) > 0
