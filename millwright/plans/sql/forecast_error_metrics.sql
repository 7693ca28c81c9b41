-- uses: vibration_anomaly_detect
SELECT equipment_type, count(*) AS point_count,
       avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse,
       CASE WHEN sum(deviation ** 2) >= 1e-9
            THEN 1 - sum(error ** 2) / sum(deviation ** 2) END AS r2
FROM (
    SELECT equipment_type, y - forecast AS error,
           y - avg(y) OVER (PARTITION BY equipment_type) AS deviation
    FROM vibration_anomaly_detect JOIN equipment ON series = equipment_id
    WHERE forecast IS NOT NULL AND equipment_type IS NOT NULL
)
GROUP BY equipment_type
