-- Topic records that are not one JSON object with an integer (or absent) eventTime and an
-- object (or absent) params, with their raw value.
SELECT topic, "partition", "offset", value
FROM topic_records
WHERE NOT coalesce(CASE WHEN json_valid(value) THEN
        json_type(value) = 'OBJECT'
        AND coalesce(json_type(value, '$.eventTime') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
        AND coalesce(json_type(value, '$.params') IN ('NULL', 'OBJECT'), true)
      ELSE false END, false)
