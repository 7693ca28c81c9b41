-- uses: fleet_health
SELECT equipment_type, count(*) AS assets, avg(health_score::DOUBLE) AS avg_health,
       row_number() OVER (ORDER BY avg_health, equipment_type) AS list_rank
FROM fleet_health
WHERE equipment_type IS NOT NULL
GROUP BY equipment_type
