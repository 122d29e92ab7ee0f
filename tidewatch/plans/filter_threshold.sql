-- Stored rows with temperature >= 25 F; NaN and NULL fail.
SELECT id, timestamp, temperature, seq
FROM readings
WHERE temperature >= 25 AND NOT isnan(temperature)
