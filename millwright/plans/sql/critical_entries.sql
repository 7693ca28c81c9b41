-- uses: fleet_health
SELECT equipment_id, status, health_score,
       name || ' (health ' || floor(health_score + 0.5)::INTEGER || ', ' || status || ')' AS entry
FROM fleet_health
WHERE health_score < 20 AND status IN ('CRITICAL', 'OFFLINE')
