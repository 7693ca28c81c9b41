-- uses: health_listing
SELECT list_rank, equipment_id, name, equipment_type, location, status, health_score
FROM health_listing
WHERE list_rank <= 20
