-- uses: critical_entries
SELECT 'CRITICAL: Equipment Health Alert' AS subject,
       coalesce(string_agg(entry, ', ' ORDER BY health_score, equipment_id), '') AS message,
       count(*) AS critical_assets
FROM critical_entries
HAVING count(*) > 0
