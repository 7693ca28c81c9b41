-- uses: asset_health
SELECT count(DISTINCT plant_name) AS plant_count, count(DISTINCT production_line) AS line_count,
       count(*) AS assets,
       (SELECT count(*) FROM sensor_readings_realtime) AS realtime_rows,
       (SELECT count(*) FROM (FROM sensor_readings_realtime LIMIT 200)) AS realtime_rows_shown
FROM asset_health
