-- For each cart, the (partition, offset) of the session-start version in force at its time.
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
carts AS (SELECT * FROM ev WHERE topic = 'addToCart'),
versions AS (
  SELECT * FROM ev WHERE topic = 'sessionStart' AND sessionId IS NOT NULL AND eventTime IS NOT NULL
),
pairs AS (
  SELECT c."partition" AS cp, c."offset" AS co,
         arg_max(v."partition", (v.eventTime, v."partition", v."offset")) AS vp,
         arg_max(v."offset", (v.eventTime, v."partition", v."offset")) AS vo
  FROM carts c JOIN versions v ON v.sessionId = c.sessionId AND v.eventTime <= c.eventTime
  GROUP BY c."partition", c."offset"
)
SELECT c."partition", c."offset", p.vp AS session_partition, p.vo AS session_offset
FROM carts c LEFT JOIN pairs p ON p.cp = c."partition" AND p.co = c."offset"
