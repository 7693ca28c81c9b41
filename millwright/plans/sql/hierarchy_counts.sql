-- uses: asset_health
SELECT 'line' AS node_level, plant_name, production_line, count(*) AS assets
FROM asset_health GROUP BY ALL
UNION ALL
SELECT 'plant', plant_name, 'all', count(*) FROM asset_health GROUP BY plant_name
