-- uses: wide_readings
SELECT reading_id, equipment_id, sensor_type, sensor_value::DECIMAL(22, 3) AS sensor_value,
       reading_ts
FROM (
    SELECT reading_id, equipment_id, sensor_type, sensor_value, reading_ts FROM sensor_values
    UNION ALL
    SELECT reading_id, equipment_id, 'vibration_mm_s', vibration_mm_s, reading_ts FROM wide_readings
    UNION ALL
    SELECT reading_id, equipment_id, 'temperature_c', temperature_c, reading_ts FROM wide_readings
    UNION ALL
    SELECT reading_id, equipment_id, 'pressure_bar', pressure_bar, reading_ts FROM wide_readings
    UNION ALL
    SELECT reading_id, equipment_id, 'current_a', current_a, reading_ts FROM wide_readings
    UNION ALL
    SELECT reading_id, equipment_id, 'operational_hours', operational_hours, reading_ts
    FROM wide_readings
)
WHERE sensor_value IS NOT NULL
