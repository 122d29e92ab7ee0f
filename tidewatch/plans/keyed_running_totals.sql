-- Per f0 in seq order: running 64-bit sum of f1 and the f2 of the key's first row.
WITH t AS (SELECT DISTINCT ON (seq) * FROM triples)
SELECT f0,
       CAST(sum(f1) OVER (PARTITION BY f0 ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS f1,
       first_value(f2) OVER (PARTITION BY f0 ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f2
FROM t
