-- uses: threshold_health, sensor_alerts, maintenance_schedule
SELECT 'equipment' AS view_name, equipment_name, equipment_type, criticality, health_status,
       health_score_pct AS health_score, current_vibration AS vibration,
       vibration_threshold AS vibration_limit, current_temperature AS temperature,
       temperature_threshold AS temperature_limit
FROM threshold_health
UNION ALL BY NAME
SELECT 'alerts' AS view_name, equipment_name, upper(split_part(sensor_type, '_', 1)) AS alert_type,
       current_value AS current_reading, threshold_high AS threshold, trend_direction,
       hours_to_breach_estimate AS hours_remaining
FROM sensor_alerts
WHERE sensor_type IN ('vibration_mm_s', 'temperature_c')
UNION ALL BY NAME
SELECT 'work_orders' AS view_name, equipment_name, wo_type AS work_order_type, priority,
       wo_status AS status, days_overdue
FROM maintenance_schedule
