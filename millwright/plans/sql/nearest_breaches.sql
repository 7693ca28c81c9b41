-- uses: sensor_alerts
SELECT row_number() OVER (ORDER BY round(hours_to_breach_estimate, 6), equipment_id, sensor_type)
           AS list_rank,
       equipment_id, equipment_name, sensor_type, current_value, threshold_high,
       hours_to_breach_estimate
FROM sensor_alerts
WHERE trend_direction = 'INCREASING' AND hours_to_breach_estimate IS NOT NULL
QUALIFY list_rank <= 15
