-- Tokens of each reading's id: trailing empty tokens removed, an id of only '_' gives none.
WITH r AS (SELECT DISTINCT ON (seq) seq, id FROM readings),
parts AS (
  SELECT seq,
         CASE WHEN id <> '' AND rtrim(id, '_') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(id, '_'), '_') END AS toks
  FROM r
)
SELECT seq, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM parts, range(1, len(toks) + 1) AS g(i)
