-- uses: plant_hierarchy, fleet_health
SELECT plant_name, production_line, equipment_id, plant_hierarchy.equipment_type, asset_name,
       name AS equipment_name, health_score, status, criticality, critical_sensors,
       warning_sensors, last_maintenance
FROM plant_hierarchy JOIN fleet_health USING (equipment_id)
