-- uses: sensor_alerts, term_scores
WITH asked AS (
    SELECT DISTINCT equipment_id, sensor_type, unnest(regexp_extract_all(
        lower(concat(split_part(sensor_type, '_', 1), ' ', equipment_type)),
        '[\p{L}\p{N}]+')) AS term
    FROM sensor_alerts
)
SELECT equipment_id, sensor_type,
       row_number() OVER (PARTITION BY equipment_id, sensor_type
                          ORDER BY round(sum(weight), 6) DESC, doc_id)::INTEGER AS result_rank,
       doc_id, sum(weight) AS score
FROM asked JOIN term_scores USING (term)
GROUP BY equipment_id, sensor_type, doc_id
QUALIFY result_rank <= 5
