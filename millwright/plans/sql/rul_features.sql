-- uses: readings_long, failure_statistics
WITH peaks AS (
    SELECT equipment_id, map(list(sensor_type), list(peak::DOUBLE)) AS peak
    FROM (SELECT equipment_id, coalesce(sensor_type, '') AS sensor_type, max(sensor_value) AS peak
          FROM readings_long GROUP BY ALL)
    GROUP BY equipment_id
)
SELECT equipment_id,
       coalesce(peak['vibration_mm_s'], 0) AS vibration,
       coalesce(peak['temperature_c'], 0) AS temperature,
       coalesce(peak['pressure_bar'], 0) AS pressure,
       coalesce(peak['current_a'], 0) AS current_a,
       coalesce(peak['rpm'], 0) AS rpm,
       (DATE '2024-01-31' - install_date)::INTEGER AS equipment_age_days,
       (DATE '2024-01-31' - last_service_date)::INTEGER AS days_since_maintenance,
       coalesce(failures, 0) AS failure_count,
       coalesce(mean_downtime_hours, 0) AS avg_downtime,
       coalesce(mean_impact, 0) AS avg_failure_cost,
       coalesce(days_since_failure, 365) AS days_since_last_failure
FROM equipment JOIN peaks USING (equipment_id) LEFT JOIN failure_statistics USING (equipment_id)
