-- uses: maintenance_schedule
SELECT row_number() OVER (
           ORDER BY days_overdue DESC, wo_id, equipment_name NULLS LAST, wo_type NULLS LAST,
                    priority NULLS LAST, cost_usd NULLS LAST, description NULLS LAST
       ) AS list_rank,
       wo_id, equipment_name, wo_type, priority, days_overdue, cost_usd, description
FROM maintenance_schedule
WHERE days_overdue > 0
QUALIFY list_rank <= 30
