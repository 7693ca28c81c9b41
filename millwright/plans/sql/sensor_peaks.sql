-- uses: readings_long
WITH peaks AS (
    SELECT equipment_id,
           max(sensor_value) FILTER (sensor_type = 'vibration_mm_s') AS vibration_mm_s,
           max(sensor_value) FILTER (sensor_type = 'temperature_c') AS temperature_c,
           max(sensor_value) FILTER (sensor_type = 'pressure_bar') AS pressure_bar,
           max(sensor_value) FILTER (sensor_type = 'current_a') AS current_a,
           max(sensor_value) FILTER (sensor_type = 'operational_hours') AS operational_hours,
           max(sensor_value) FILTER (sensor_type = 'rpm') AS rpm
    FROM readings_long
    GROUP BY equipment_id
), reports AS (
    SELECT equipment_id, max(reading_ts) AS last_reading_ts
    FROM (FROM wide_readings UNION ALL BY NAME FROM sensor_values)
    GROUP BY equipment_id
)
FROM (SELECT equipment_id FROM equipment)
LEFT JOIN peaks USING (equipment_id)
LEFT JOIN reports USING (equipment_id)
