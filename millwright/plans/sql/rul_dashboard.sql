-- uses: rul_predictions
SELECT 'kpi' AS panel, unnest(['assets', 'imminent', 'avg_days', 'avg_health']) AS category,
       'all' AS series,
       unnest([count(*), count(*) FILTER (failure_risk = 'IMMINENT'),
               avg(predicted_days_to_failure), avg(health_score)]) AS measure_value,
       NULL::DOUBLE AS share_pct
FROM rul_predictions
UNION ALL
SELECT 'share', failure_risk, 'all', count(*), 100 * count(*) / sum(count(*)) OVER ()
FROM rul_predictions GROUP BY failure_risk
UNION ALL
SELECT 'bar', equipment_type, failure_risk, avg(predicted_days_to_failure), NULL
FROM rul_predictions
WHERE equipment_type IN (
    SELECT equipment_type FROM rul_predictions WHERE equipment_type IS NOT NULL
    GROUP BY 1 ORDER BY avg(predicted_days_to_failure) DESC, 1 LIMIT 20)
GROUP BY equipment_type, failure_risk
