SELECT plant_name, production_line, equipment_id, equipment_type,
       equipment_id || '-' || replace(equipment_type, '_', '-') AS asset_name,
       install_date AS installed_date
FROM (SELECT *, row_number() OVER (ORDER BY equipment_id) - 1 AS asset_no FROM equipment)
JOIN (SELECT *, row_number() OVER (ORDER BY production_line) - 1 AS line_no FROM production_lines)
  ON line_no = asset_no % (SELECT count(*) FROM production_lines)
