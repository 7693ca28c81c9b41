-- uses: fleet_health
SELECT 'kpi' AS panel, unnest(['assets', 'critical', 'warning', 'avg_health']) AS category,
       'all' AS series,
       unnest([count(*), count(*) FILTER (status = 'CRITICAL'),
               count(*) FILTER (status = 'WARNING'),
               avg(health_score)]) AS measure_value,
       NULL::DOUBLE AS share_pct
FROM fleet_health
UNION ALL
SELECT 'share', status, 'all', count(*), 100 * count(*) / sum(count(*)) OVER ()
FROM fleet_health GROUP BY status
UNION ALL
SELECT 'bar', equipment_type, status, avg(health_score), NULL
FROM fleet_health
WHERE equipment_type IN (
    SELECT equipment_type FROM fleet_health WHERE equipment_type IS NOT NULL
    GROUP BY 1 ORDER BY avg(health_score) DESC, 1 LIMIT 20)
GROUP BY equipment_type, status
