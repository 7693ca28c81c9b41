-- uses: wide_readings
SELECT equipment_id AS series, date_trunc('hour', reading_ts) AS ds, avg(vibration_mm_s) AS y
FROM wide_readings
GROUP BY ALL
