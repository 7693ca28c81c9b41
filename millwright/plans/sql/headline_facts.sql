-- uses: fleet_health, sensor_alerts, fleet_kpis
-- The fleet headline without its sentence.
SELECT equipment_id, name, floor(health_score)::INTEGER AS health_pct,
       CASE sensor_type WHEN 'vibration_mm_s' THEN 'Vibration'
                        WHEN 'temperature_c' THEN 'Temperature'
                        WHEN 'pressure_bar' THEN 'Pressure' WHEN 'current_a' THEN 'Current'
                        ELSE 'Operational Hours' END AS sensor_label,
       CASE WHEN hours_to_breach_estimate < 0 THEN 'EXCEEDED'
            ELSE 'APPROACHING' END AS breach_state,
       current_value, threshold_high, coalesce(hours_to_breach_estimate, 6) AS hours_to_breach,
       (SELECT breached_sensors FROM fleet_kpis) AS breached_sensors,
       (SELECT upcoming_breaches FROM fleet_kpis) AS upcoming_breaches,
       (SELECT backlog_cost FROM fleet_kpis) AS backlog_cost
FROM (SELECT * FROM fleet_health WHERE status IN ('CRITICAL', 'OFFLINE')
      ORDER BY health_score, equipment_id LIMIT 1)
JOIN sensor_alerts USING (equipment_id)
ORDER BY hours_to_breach_estimate NULLS LAST, sensor_type
LIMIT 1
