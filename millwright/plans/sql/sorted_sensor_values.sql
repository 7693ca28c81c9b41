-- uses: readings_long
-- All values behind each row of the percentile profile.
SELECT equipment_type, sensor_type, list(sensor_value ORDER BY sensor_value) AS sensor_values
FROM readings_long JOIN equipment USING (equipment_id)
WHERE equipment_type IS NOT NULL AND sensor_type IS NOT NULL
GROUP BY ALL
