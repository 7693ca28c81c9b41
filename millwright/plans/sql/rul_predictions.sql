-- uses: rul_features, fleet_health
WITH estimates AS (
    SELECT *,
           coalesce(MAP {'CRITICAL': 150, 'OFFLINE': 170, 'WARNING': 80}[status], 0) AS penalty,
           floor(days_since_last_failure - penalty + (health_score - 50) * 1.5 + 0.5) AS days
    FROM rul_features JOIN fleet_health USING (equipment_id)
)
SELECT equipment_id, name AS equipment_name, equipment_type, status, health_score,
       vibration, temperature, pressure, current_a, failure_count,
       least(greatest(days, 5), 365)::INTEGER AS predicted_days_to_failure,
       CASE WHEN days <= 7 THEN 'IMMINENT' WHEN days <= 30 THEN 'SOON'
            WHEN days <= 90 THEN 'MONITOR' ELSE 'HEALTHY' END AS failure_risk,
       TIMESTAMP '2024-01-31' AS prediction_ts
FROM estimates
