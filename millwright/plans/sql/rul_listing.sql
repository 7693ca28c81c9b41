-- uses: rul_predictions
SELECT row_number() OVER (ORDER BY predicted_days_to_failure, equipment_id) AS list_rank,
       equipment_id, equipment_name, equipment_type, status, health_score,
       predicted_days_to_failure, failure_risk, failure_count
FROM rul_predictions
