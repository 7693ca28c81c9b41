-- uses: sensor_rollup
SELECT DISTINCT ON (asset_id) asset_id,
       format(E'Asset: {}\nLocation: {} / {}\nStatus: {}\nCriticality: {}\nHealth score: {}\n'
              || E'Critical sensors: {}\nWarning sensors: {}\nAnomaly: {} (severity {})\n'
              || 'Sensor value: {} / threshold {}',
              asset_name, plant_name, production_line, status, criticality, health_score::VARCHAR,
              critical_sensors, warning_sensors, ifnull(anomaly_type, 'NONE'),
              ifnull(severity, 'NONE'), ifnull(sensor_value::VARCHAR, 'n/a'),
              ifnull(threshold::VARCHAR, 'n/a')) AS context_text
FROM sensor_rollup
ORDER BY asset_id, hours_to_breach NULLS LAST, anomaly_type
