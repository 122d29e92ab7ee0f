-- Accepted records (one JSON object, integer or absent eventTime, object or absent params)
-- as typed events; non-string params values as their JSON text.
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
)
SELECT * FROM ev
