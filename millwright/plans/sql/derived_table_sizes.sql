-- uses: threshold_health, fleet_health, sensor_alerts, maintenance_schedule, plant_hierarchy
-- uses: asset_health, asset_model_snapshot, sensor_rollup, hourly_vibration_series
-- uses: rul_features, rul_predictions
SELECT 'threshold_health' AS table_name, count(*) AS row_count,
       count(DISTINCT equipment_id) AS assets
FROM threshold_health
UNION ALL SELECT 'fleet_health', count(*), count(DISTINCT equipment_id) FROM fleet_health
UNION ALL SELECT 'sensor_alerts', count(*), count(DISTINCT equipment_id) FROM sensor_alerts
UNION ALL SELECT 'maintenance_schedule', count(*), count(DISTINCT equipment_id)
          FROM maintenance_schedule
UNION ALL SELECT 'plant_hierarchy', count(*), count(DISTINCT equipment_id) FROM plant_hierarchy
UNION ALL SELECT 'asset_health', count(*), count(DISTINCT equipment_id) FROM asset_health
UNION ALL SELECT 'asset_model_snapshot', count(*), count(DISTINCT asset_id)
          FROM asset_model_snapshot
UNION ALL SELECT 'sensor_rollup', count(*), count(DISTINCT asset_id) FROM sensor_rollup
UNION ALL SELECT 'hourly_vibration_series', count(*), count(DISTINCT series)
          FROM hourly_vibration_series
UNION ALL SELECT 'rul_features', count(*), count(DISTINCT equipment_id) FROM rul_features
UNION ALL SELECT 'rul_predictions', count(*), count(DISTINCT equipment_id) FROM rul_predictions
