-- Id tokens of readings with temperature >= 25 F, one row per token per reading.
WITH r AS (
  SELECT DISTINCT ON (seq) * FROM readings
  WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
),
parts AS (
  SELECT CASE WHEN id <> '' AND rtrim(id, '_') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(id, '_'), '_') END AS toks
  FROM r
  WHERE temperature >= 25 AND NOT isnan(temperature)
)
SELECT toks[i] AS token FROM parts, range(1, len(toks) + 1) AS g(i)
