-- uses: hourly_vibration_series, vibration_anomaly_fit
SELECT series, ds, y,
       intercept + slope * date_diff('hour', TIMESTAMP '2024-01-28', ds) AS forecast,
       forecast - 2.576 * sigma AS lower_bound,
       forecast + 2.576 * sigma AS upper_bound,
       y NOT BETWEEN lower_bound AND upper_bound AS is_anomaly
FROM hourly_vibration_series LEFT JOIN vibration_anomaly_fit USING (series)
WHERE series IS NOT NULL AND y IS NOT NULL AND ds >= TIMESTAMP '2024-01-28'
