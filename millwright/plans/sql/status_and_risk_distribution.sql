-- uses: fleet_health, rul_predictions
SELECT 'status' AS breakdown, status AS category, count(*) AS assets,
       100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM fleet_health GROUP BY status
UNION ALL
SELECT 'failure_risk', failure_risk, count(*), 100 * count(*) / sum(count(*)) OVER ()
FROM rul_predictions GROUP BY failure_risk
