-- The reading history and the live readings together.
SELECT * FROM sensor_readings
UNION ALL
SELECT * EXCLUDE (ingested_at) FROM sensor_readings_realtime
