-- uses: plant_hierarchy
SELECT equipment_id, asset_name,
       CASE WHEN asset_name IS NULL THEN 'FAILED'
            WHEN asset_name IN (SELECT asset_name FROM registered_assets) THEN 'SKIPPED'
            ELSE 'CREATED' END AS outcome,
       CASE WHEN asset_name NOT IN (SELECT asset_name FROM registered_assets) THEN
           format('{} {} on {} at {}', equipment_type, equipment_id, production_line, plant_name)
       END AS description
FROM plant_hierarchy
