-- uses: asset_health
SELECT equipment_id AS asset_id, equipment_name AS asset_name, 'fleet/assets' AS asset_model_id,
       production_line AS parent_asset, health_score, critical_sensors, warning_sensors,
       criticality, plant_name AS plant, last_maintenance::VARCHAR AS last_maintenance,
       TIMESTAMP '2024-01-31' AS created_at
FROM asset_health
