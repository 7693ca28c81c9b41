-- uses: maintenance_schedule
SELECT 'wo_status' AS breakdown, wo_status AS category, count(*) AS order_count,
       100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM maintenance_schedule GROUP BY wo_status
UNION ALL
SELECT 'priority', priority, count(*), 100 * count(*) / sum(count(*)) OVER ()
FROM maintenance_schedule WHERE priority IS NOT NULL GROUP BY priority
