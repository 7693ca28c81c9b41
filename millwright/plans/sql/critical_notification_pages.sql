-- uses: critical_entries
SELECT (place - 1) // 25 + 1 AS page_no, 'CRITICAL: Equipment Health Alert' AS subject,
       coalesce(string_agg(entry, ', ' ORDER BY place), '') AS message,
       count(*) AS critical_assets
FROM (SELECT *, row_number() OVER (ORDER BY health_score, equipment_id) AS place
      FROM critical_entries)
GROUP BY page_no
