-- uses: maintenance_schedule
SELECT count(*) AS active_orders,
       count(*) FILTER (days_overdue > 0) AS overdue_orders,
       100 * overdue_orders / greatest(active_orders, 1) AS overdue_pct,
       coalesce(avg(days_overdue) FILTER (days_overdue > 0), 0) AS avg_days_overdue,
       avg_days_overdue > 150 AS far_behind,
       coalesce(sum(cost_usd), 0)::DECIMAL(20, 2) AS cost_exposure
FROM maintenance_schedule
