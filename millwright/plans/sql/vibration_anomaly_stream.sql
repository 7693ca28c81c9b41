WITH hours AS (
    SELECT equipment_id AS series, date_trunc('hour', reading_ts) AS ds,
           date_diff('hour', TIMESTAMP '2024-01-28', ds) AS x,
           avg(vibration_mm_s) AS y, count(ingested_at) AS live_values
    FROM (SELECT * FROM sensor_readings UNION ALL BY NAME SELECT * FROM sensor_readings_realtime)
    WHERE equipment_id IS NOT NULL AND reading_ts IS NOT NULL AND vibration_mm_s IS NOT NULL
      AND (ingested_at IS NULL OR reading_ts >= TIMESTAMP '2024-01-28')
    GROUP BY series, ds
), lines AS (
    SELECT series, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM hours WHERE x < 0 GROUP BY series HAVING count(*) >= 3
), models AS (
    SELECT series, a, b, greatest(sqrt(sum((y - a - b * x) ** 2) / (count(*) - 2)), 0.001) AS sigma
    FROM hours JOIN lines USING (series) WHERE x < 0 GROUP BY ALL
)
SELECT series, ds, y, a + b * x AS forecast,
       forecast - 2.576 * sigma AS lower_bound,
       forecast + 2.576 * sigma AS upper_bound,
       y NOT BETWEEN lower_bound AND upper_bound AS is_anomaly
FROM hours LEFT JOIN models USING (series)
WHERE live_values > 0
