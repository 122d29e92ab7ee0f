-- Usable readings (time and temperature present), one row per seq, with the UTC event time.
SELECT DISTINCT ON (seq) seq, id, timestamp, temperature, epoch_ms(timestamp) AS event_time
FROM readings
WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
