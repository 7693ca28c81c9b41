-- uses: sensor_alerts
SELECT count(*) AS active_alerts,
       count(*) FILTER (hours_to_breach_estimate < 0) AS already_breached,
       count(*) FILTER (trend_direction = 'INCREASING') AS increasing_alerts,
       count(*) FILTER (trend_direction = 'INCREASING' AND hours_to_breach_estimate < 6)
           AS urgent_alerts
FROM sensor_alerts
