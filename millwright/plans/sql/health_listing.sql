-- uses: fleet_health
SELECT row_number() OVER (ORDER BY health_score, equipment_id) AS list_rank,
       * EXCLUDE (last_maintenance)
FROM fleet_health
