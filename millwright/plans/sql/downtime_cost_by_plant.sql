-- uses: plant_hierarchy
WITH placed AS (
    SELECT *, date_trunc('month', failure_date)::DATE AS failure_month,
           sum(coalesce(total_impact, 0))
               OVER (PARTITION BY plant_name, failure_month, root_cause) AS cause_impact
    FROM failure_history JOIN plant_hierarchy USING (equipment_id)
    WHERE failure_date IS NOT NULL
)
SELECT plant_name, failure_month, count(*) AS failure_count,
       coalesce(sum(downtime_hours), 0)::BIGINT AS downtime_hours,
       coalesce(sum(repair_cost), 0)::DECIMAL(22, 2) AS repair_cost,
       coalesce(sum(production_loss), 0)::DECIMAL(22, 2) AS production_loss,
       coalesce(sum(total_impact), 0)::DECIMAL(22, 2) AS total_impact,
       first(root_cause ORDER BY cause_impact DESC, root_cause)
           FILTER (root_cause != '') AS top_cause
FROM placed
GROUP BY plant_name, failure_month
