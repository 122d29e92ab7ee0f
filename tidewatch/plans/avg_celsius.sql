-- Mean Celsius per sensor and 1 s epoch-aligned window, stamped with the window end.
WITH r AS (
  SELECT DISTINCT ON (seq) * FROM readings
  WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
)
SELECT id,
       timestamp - (((timestamp % 1000) + 1000) % 1000) + 1000 AS timestamp,
       avg((temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE)) AS temperature
FROM r
GROUP BY 1, 2
