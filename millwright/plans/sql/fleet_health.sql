-- uses: sensor_states
WITH counted AS (
    SELECT equipment_id,
           count(*) FILTER (state = 'critical') AS critical_sensors,
           count(*) FILTER (state = 'warning') AS warning_sensors,
           greatest(100 - 22.5 * critical_sensors - 10 * warning_sensors, 0) AS score
    FROM sensor_states
    GROUP BY equipment_id
)
SELECT equipment_id, equipment_name AS name, equipment_type, location,
       CASE WHEN status = 'OFFLINE' THEN status WHEN score < 30 THEN 'CRITICAL'
            WHEN score < 60 THEN 'WARNING' ELSE 'OPERATIONAL' END AS status,
       criticality, score::DECIMAL(4, 1) AS health_score, critical_sensors, warning_sensors,
       last_service_date AS last_maintenance
FROM equipment JOIN counted USING (equipment_id)
