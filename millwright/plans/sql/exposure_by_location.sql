-- uses: rul_predictions, maintenance_schedule
WITH assets AS (
    SELECT coalesce(location, 'UNKNOWN') AS location, health_score,
           failure_risk IN ('IMMINENT', 'SOON') AS is_at_risk,
           (SELECT count(*) FROM maintenance_schedule
            WHERE equipment_id = p.equipment_id) AS orders,
           (SELECT sum(cost_usd) FROM maintenance_schedule
            WHERE equipment_id = p.equipment_id) AS cost
    FROM rul_predictions AS p JOIN equipment USING (equipment_id)
)
SELECT location, count(*) AS assets, avg(health_score) AS avg_health,
       count(*) FILTER (is_at_risk) AS at_risk_assets, sum(orders)::BIGINT AS active_orders,
       coalesce(sum(cost), 0)::DECIMAL(20, 2) AS backlog_cost,
       coalesce(sum(cost) FILTER (is_at_risk), 0)::DECIMAL(20, 2) AS at_risk_cost
FROM assets
GROUP BY location
