-- The id of every stored row.
SELECT id FROM readings
