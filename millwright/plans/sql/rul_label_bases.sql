-- uses: rul_features, failure_statistics, fleet_health
-- The training set without its noisy label.
SELECT rul_features.*,
       coalesce(days_since_failure, 200)
       - coalesce(MAP {'CRITICAL': 150, 'OFFLINE': 170, 'WARNING': 80}[status], 0) AS label_base
FROM rul_features
LEFT JOIN failure_statistics USING (equipment_id)
LEFT JOIN fleet_health USING (equipment_id)
