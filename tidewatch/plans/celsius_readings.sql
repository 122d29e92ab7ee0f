-- Every stored row with its temperature in Celsius (double 5/9).
SELECT id, timestamp, (temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE) AS temperature, seq
FROM readings
