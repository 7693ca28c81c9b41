-- uses: hourly_vibration_series
WITH points AS (
    SELECT series, y, date_diff('hour', TIMESTAMP '2024-01-28', ds) AS x
    FROM hourly_vibration_series
    WHERE series IS NOT NULL AND y IS NOT NULL AND ds < TIMESTAMP '2024-01-28'
), lines AS (
    SELECT series, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM points GROUP BY series HAVING count(*) >= 3
)
SELECT series, count(*) AS train_points,
       CASE WHEN abs(b) <= 1e-9 THEN 0 ELSE b END AS slope,
       CASE WHEN abs(a) <= 1e-9 THEN 0 ELSE a END AS intercept,
       CASE WHEN count(*) >= 3
            THEN greatest(sqrt(sum((y - a - b * x) ** 2) / (count(*) - 2)), 0.001) END AS sigma
FROM points LEFT JOIN lines USING (series)
GROUP BY series, a, b
