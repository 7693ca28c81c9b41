-- uses: fleet_health, sensor_alerts, maintenance_schedule, rul_predictions
SELECT 'critical_equipment' AS question, equipment_id AS subject, health_score::DOUBLE AS answer
FROM fleet_health WHERE status = 'CRITICAL'
UNION ALL
(SELECT 'lowest_health', equipment_id, health_score FROM fleet_health ORDER BY 3, 2 LIMIT 1)
UNION ALL
(SELECT 'most_critical', equipment_id, health_score FROM fleet_health
 WHERE status IN ('CRITICAL', 'OFFLINE') ORDER BY 3, 2 LIMIT 1)
UNION ALL
SELECT 'imminent_equipment', equipment_id, predicted_days_to_failure
FROM rul_predictions WHERE failure_risk = 'IMMINENT'
UNION ALL
SELECT 'avg_health_by_type', equipment_type, avg(health_score)
FROM fleet_health WHERE equipment_type IS NOT NULL GROUP BY equipment_type
UNION ALL
SELECT 'active_alerts', 'fleet', count(*) FROM sensor_alerts
UNION ALL
SELECT 'warning_assets', 'fleet', count(*) FROM fleet_health WHERE status = 'WARNING'
UNION ALL
SELECT 'overdue_orders', 'fleet', count(*) FROM maintenance_schedule WHERE days_overdue > 0
UNION ALL
SELECT 'imminent_assets', 'fleet', count(*) FROM rul_predictions WHERE failure_risk = 'IMMINENT'
UNION ALL
SELECT 'avg_days_to_failure', 'fleet', avg(predicted_days_to_failure) FROM rul_predictions
