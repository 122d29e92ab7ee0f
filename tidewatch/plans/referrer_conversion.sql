-- Session starts, converted starts and carts by referrer.
WITH acc AS (
  SELECT topic, "partition", "offset", value
  FROM topic_records
  WHERE CASE WHEN json_valid(value) THEN
          json_type(value) = 'OBJECT'
          AND coalesce(json_type(value, '$.eventTime') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
          AND coalesce(json_type(value, '$.params') IN ('NULL', 'OBJECT'), true)
        ELSE false END
),
ev AS (
  SELECT topic, "partition", "offset",
         json_extract_string(value, '$.app') AS app,
         json_extract_string(value, '$.channel') AS channel,
         json_extract_string(value, '$.deviceId') AS deviceId,
         json_extract_string(value, '$.sessionId') AS sessionId,
         json_extract_string(value, '$.eventId') AS eventId,
         CAST(json_extract_string(value, '$.eventTime') AS BIGINT) AS eventTime,
         json_extract_string(value, '$.eventName') AS eventName,
         CASE WHEN json_type(value, '$.params') = 'OBJECT' THEN
           map_from_entries(list_transform(
             map_entries(json_transform(json_extract(value, '$.params'), '"MAP(VARCHAR, JSON)"')),
             lambda e: struct_pack(key := e.key, value := CASE json_type(e.value)
                                      WHEN 'VARCHAR' THEN e.value ->> '$'
                                      WHEN 'NULL' THEN NULL
                                      ELSE CAST(e.value AS VARCHAR) END)))
         END AS params
  FROM acc
),
once AS (
  SELECT *, params['referrer'] AS referrer FROM ev
  QUALIFY eventId IS NULL OR row_number() OVER (PARTITION BY topic, eventId ORDER BY "partition", "offset") = 1
),
starts AS (SELECT * FROM once WHERE topic = 'sessionStart' AND sessionId IS NOT NULL AND eventTime IS NOT NULL),
matched AS (
  SELECT (SELECT max(row(s.eventTime, s."partition", s."offset")) FROM starts s
          WHERE s.sessionId = c.sessionId AND s.eventTime <= c.eventTime) AS start
  FROM once c WHERE topic = 'addToCart'
),
by_start AS (SELECT start, count(*) AS n FROM matched GROUP BY start)
SELECT referrer, CAST(sum(starts) AS BIGINT) AS starts, CAST(sum(converted) AS BIGINT) AS converted_starts, CAST(sum(n) AS BIGINT) AS carts
FROM (SELECT referrer, 1 AS starts, CASE WHEN n > 0 THEN 1 ELSE 0 END AS converted, coalesce(n, 0) AS n
      FROM starts LEFT JOIN by_start ON start = row(eventTime, "partition", "offset")
      UNION ALL SELECT NULL, 0, 0, n FROM by_start WHERE start IS NULL)
GROUP BY referrer
