-- uses: asset_limits
-- Every check is worked out from scratch, on the readings that it could see.
WITH arrivals AS (
    SELECT equipment_id, reading_id, reading_ts, known_at,
           unnest(['vibration_mm_s', 'temperature_c', 'pressure_bar', 'current_a',
                   'operational_hours']) AS sensor_type,
           unnest([vibration_mm_s, temperature_c, pressure_bar, current_a, operational_hours])
               AS sensor_value
    FROM (SELECT *, reading_ts AS known_at FROM sensor_readings
          UNION ALL SELECT * FROM sensor_readings_realtime)
    UNION ALL
    SELECT equipment_id, reading_id, reading_ts, reading_ts, sensor_type, sensor_value
    FROM sensor_values
), judged AS (
    SELECT equipment_id, sensor_type, known_at,
           row_number() OVER (ORDER BY reading_ts, reading_id NULLS FIRST, sensor_value) AS recency,
           CASE WHEN sensor_value NOT BETWEEN low AND high THEN 22.5
                WHEN sensor_value > high - 0.1 * abs(high) THEN 10 ELSE 0 END AS cost
    FROM arrivals JOIN asset_limits USING (equipment_id, sensor_type)
    WHERE sensor_value IS NOT NULL AND reading_ts IS NOT NULL
), seen AS (
    SELECT check_ts, equipment_id, sensor_type, arg_max(cost, recency) AS cost
    FROM generate_series(TIMESTAMP '2024-01-30 00:05:00', TIMESTAMP '2024-01-31', INTERVAL 5 MINUTE)
         AS checks(check_ts)
    JOIN judged ON known_at < check_ts
    GROUP BY ALL
), scores AS (
    SELECT check_ts, equipment_id, greatest(100 - sum(cost), 0) AS score FROM seen GROUP BY ALL
)
SELECT check_ts, count(*) AS critical_assets,
       count(*) FILTER (status = 'OFFLINE') AS offline_assets,
       min(score)::DECIMAL(4, 1) AS lowest_score,
       first(equipment_id ORDER BY score, equipment_id) AS worst_equipment_id
FROM scores JOIN equipment USING (equipment_id)
WHERE score < 20
GROUP BY check_ts
