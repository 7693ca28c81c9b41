WITH breakdowns AS (
    SELECT equipment_type, equipment_id, failure_date, max(downtime_hours) AS downtime,
           epoch_us(failure_date)
           - lag(epoch_us(failure_date)) OVER (PARTITION BY equipment_id ORDER BY failure_date)
           AS gap
    FROM failure_history JOIN equipment USING (equipment_id)
    WHERE failure_date < TIMESTAMP '2024-01-31' AND equipment_type IS NOT NULL
    GROUP BY equipment_type, equipment_id, failure_date
)
SELECT equipment_type, count(DISTINCT equipment_id) AS failed_assets, count(*) AS breakdowns,
       count(gap) AS gap_count, avg(gap) / 86400e6 AS mtbf_days, avg(downtime) AS avg_downtime_hours
FROM breakdowns
GROUP BY equipment_type
