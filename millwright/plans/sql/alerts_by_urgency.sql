-- uses: sensor_alerts
SELECT row_number() OVER (
           ORDER BY round(hours_to_breach_estimate, 6) NULLS LAST, equipment_id, sensor_type
       ) AS list_rank,
       * EXCLUDE (is_breached)
FROM sensor_alerts
