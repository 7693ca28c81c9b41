-- The limits that apply to each sensor of each asset.
SELECT equipment_id,
       unnest(['vibration_mm_s', 'temperature_c', 'pressure_bar', 'current_a', 'operational_hours'])
           AS sensor_type,
       unnest([0, -20, 2, 0, 0])::DECIMAL(8, 2) AS low,
       unnest([coalesce(vibration_threshold, 6), coalesce(temperature_threshold, 85),
               coalesce(pressure_threshold, 12), 50, 50000])::DECIMAL(8, 2) AS high
FROM equipment
