-- uses: asset_health
SELECT plant_name, production_line, equipment_id, equipment_name, equipment_type, status,
       health_score, critical_sensors, warning_sensors,
       row_number() OVER (line ORDER BY equipment_name NULLS LAST, equipment_id) AS rank_by_name,
       row_number() OVER (line ORDER BY health_score, equipment_id) AS rank_by_score
FROM asset_health
WINDOW line AS (PARTITION BY plant_name, production_line)
