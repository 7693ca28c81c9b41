-- uses: fleet_health
SELECT row_number() OVER (ORDER BY health_score, equipment_id) AS list_rank,
       equipment_id, name, status, criticality, health_score,
       format('{} - {} ({}, health {})', equipment_id, name, status, health_score::VARCHAR)
           AS option_label
FROM fleet_health
WHERE status != 'OPERATIONAL'
QUALIFY list_rank <= 30
