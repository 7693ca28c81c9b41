-- uses: rul_predictions, maintenance_schedule
SELECT equipment_id, failure_risk, predicted_days_to_failure,
       DATE '2024-01-31' + predicted_days_to_failure AS due_date,
       count(wo_status) AS active_orders, count(*) FILTER (days_overdue > 0) AS overdue_orders
FROM rul_predictions LEFT JOIN maintenance_schedule USING (equipment_id)
WHERE failure_risk IN ('IMMINENT', 'SOON')
GROUP BY equipment_id, failure_risk, predicted_days_to_failure
HAVING 0 = count(*) FILTER (
    wo_status = 'IN_PROGRESS' OR scheduled_date::DATE
        BETWEEN DATE '2024-01-31' AND DATE '2024-01-31' + predicted_days_to_failure)
