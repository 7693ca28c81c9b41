SELECT equipment_id, count(*) AS failures, avg(downtime_hours) AS mean_downtime_hours,
       avg(total_impact) AS mean_impact, max(failure_date)::DATE AS last_failure_date,
       (DATE '2024-01-31' - last_failure_date)::INTEGER AS days_since_failure
FROM failure_history
WHERE equipment_id IS NOT NULL
GROUP BY equipment_id
