-- uses: sensor_trends, asset_limits
SELECT *,
       CASE WHEN current_value NOT BETWEEN low AND high THEN 'critical'
            WHEN current_value > high - 0.1 * abs(high) THEN 'warning'
            ELSE 'normal' END AS state
FROM sensor_trends JOIN asset_limits USING (equipment_id, sensor_type)
