-- uses: sensor_states
SELECT equipment_id, equipment_name, equipment_type, sensor_type, current_value,
       high AS threshold_high, low AS threshold_low, trend_direction,
       CASE WHEN current_value < low AND trend_direction = 'DECREASING'
            THEN (low - current_value)::DOUBLE / slope_per_hour
            WHEN current_value >= low AND trend_direction = 'INCREASING'
            THEN (high - current_value)::DOUBLE / slope_per_hour
       END AS hours_to_breach_estimate,
       100 * current_value::DOUBLE / nullif(high, 0)::DOUBLE AS pct_to_threshold,
       state = 'critical' AS is_breached
FROM sensor_states JOIN equipment USING (equipment_id)
WHERE state != 'normal'
