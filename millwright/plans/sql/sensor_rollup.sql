-- uses: asset_health, sensor_alerts
SELECT plant_name, production_line, equipment_id AS asset_id,
       asset_health.equipment_name AS asset_name, health_score, critical_sensors, warning_sensors,
       status, criticality, sensor_type AS anomaly_type, trend_direction AS severity,
       current_value AS sensor_value, threshold_high AS threshold,
       hours_to_breach_estimate AS hours_to_breach
FROM asset_health LEFT JOIN sensor_alerts USING (equipment_id)
