-- Periods of equal price for each article of a seller, from its carts.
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
seen AS (
  SELECT params['sellerId'] AS sellerId, params['skuId'] AS skuId, eventTime, params['discountedPrice'] AS p
  FROM ev
  WHERE topic = 'addToCart' AND eventTime IS NOT NULL AND sellerId IS NOT NULL AND skuId IS NOT NULL
    AND regexp_full_match(p, '[0-9]{1,9}(\.[0-9]{1,9})?')
  QUALIFY row_number() OVER (PARTITION BY sellerId, skuId, eventTime ORDER BY "partition" DESC, "offset" DESC) = 1
),
changes AS (
  SELECT sellerId, skuId, CAST(p AS DECIMAL(18, 9)) AS price, eventTime AS valid_from FROM seen
  QUALIFY lag(price) OVER (PARTITION BY sellerId, skuId ORDER BY eventTime) IS DISTINCT FROM price
)
SELECT *, lead(valid_from) OVER (PARTITION BY sellerId, skuId ORDER BY valid_from) AS valid_until FROM changes
