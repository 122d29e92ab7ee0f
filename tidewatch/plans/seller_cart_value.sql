-- Carts, units and cart value by hour and seller.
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
  SELECT *, params['sellerId'] AS sellerId FROM ev
  QUALIFY eventId IS NULL OR row_number() OVER (PARTITION BY topic, eventId ORDER BY "partition", "offset") = 1
),
carts AS (
  SELECT *, params['quantity'] AS q, params['discountedPrice'] AS p,
         coalesce(regexp_full_match(q, '[0-9]{1,9}') AND TRY_CAST(q AS BIGINT) > 0
                  AND regexp_full_match(p, '[0-9]{1,9}(\.[0-9]{1,9})?'), false) AS readable
  FROM once WHERE topic = 'addToCart'
)
SELECT make_timestamp(CAST(floor(eventTime / 3600) AS BIGINT) * 3600000000) AS hour, sellerId, count(*) AS carts,
       count(*) FILTER (NOT readable) AS unreadable,
       CAST(coalesce(sum(TRY_CAST(q AS BIGINT)) FILTER (readable), 0) AS BIGINT) AS units,
       coalesce(sum(TRY_CAST(q AS BIGINT) * TRY_CAST(p AS DOUBLE)) FILTER (readable), 0.0) AS cart_value
FROM carts GROUP BY ALL
