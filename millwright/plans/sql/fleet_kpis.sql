-- uses: fleet_health, sensor_alerts, maintenance_schedule
SELECT count(*) AS assets,
       count(*) FILTER (status = 'CRITICAL') AS critical_assets,
       count(*) FILTER (status = 'WARNING') AS warning_assets,
       count(*) FILTER (status = 'OFFLINE') AS offline_assets,
       avg(health_score) AS avg_health,
       (SELECT count(*) FROM sensor_alerts WHERE hours_to_breach_estimate < 0) AS breached_sensors,
       (SELECT count(*) FROM sensor_alerts
        WHERE trend_direction = 'INCREASING'
          AND hours_to_breach_estimate > 0 AND hours_to_breach_estimate < 6) AS upcoming_breaches,
       (SELECT coalesce(sum(cost_usd), 0) FROM maintenance_schedule)::DECIMAL(20, 2) AS backlog_cost
FROM fleet_health
